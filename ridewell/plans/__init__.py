"""Pure transforms from DataFrames to DataFrames."""
