"""Business logic, with one package per domain.

In each package, `queries` contains the entry points, which take a SparkSession and an input
directory and return a DataFrame. The other modules transform DataFrames regardless of source.
"""
