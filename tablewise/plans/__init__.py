"""Analyses: each function takes DataFrames and returns a lazy DataFrame.

Modules hold, next to each analysis, a DuckDB SQL statement that states the same
result over the raw tables; the tests compare the two.
"""
