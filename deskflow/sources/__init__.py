"""Readers that load files, databases and stored tables into DataFrames."""
