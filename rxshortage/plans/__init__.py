"""The jobs as functions from input DataFrames to result DataFrames."""
