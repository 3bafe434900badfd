"""Operators for preparing language-model training text, each a function on DataFrames."""
