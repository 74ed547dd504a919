"""Column-level building blocks: parsing, text cleaning and labels.

Every function maps Columns to a Column built from Spark SQL functions, so it runs
inside whole-stage code generation with no Python in the data path.
"""
