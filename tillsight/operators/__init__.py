"""The analysis steps, as functions that take DataFrames and return DataFrames or small models."""
