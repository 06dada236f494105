"""Nested material master documents to clean, keyed tables on Spark DataFrames."""
