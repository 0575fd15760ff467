"""Drug shortage early-warning analytics on Apache Spark.

The package turns a flat export of drug shortage reports, landed refresh pages and
a drug product catalogue into per-drug history features, trains a class-balanced
logistic regression, scores every drug and answers the explorer's filter, summary
and top-k questions, all as DataFrame, SQL and MLlib jobs.

Layout:

* ``functions``  column expressions (DIN keys, literal cells, instants, risk percent)
* ``operators``  reusable DataFrame operators (latest version per key, exact median
  fill, fixed bands, ROC area, regex matching of logged searches)
* ``sources``    declared-schema readers and writers (Parquet tables, JSON pages, CSV)
* ``plans``      the jobs themselves, each a function from DataFrames to a DataFrame
* ``streaming``  Structured Streaming versions of the refresh jobs
* ``jobs``       one entry point per job taking ``(spark, base_dir)``
"""

__all__ = ["jobs"]
