"""DataFrame transformations: plain functions that take and return DataFrames."""
