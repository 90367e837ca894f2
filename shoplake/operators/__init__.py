"""Operators: plain functions from DataFrames to DataFrames.  None creates a session, and none
collects a table; a few read one scalar (a count or a bound) with a single aggregate."""
