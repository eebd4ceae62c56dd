"""Operators that take DataFrames and return DataFrames or fitted models, independent of table locations."""
