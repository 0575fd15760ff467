"""Training-data operators: tokenising, filtering, deduplicating and mixing text corpora."""
