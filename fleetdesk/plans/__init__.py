"""Queries and writing jobs over a folder of desk tables, with reference SQL."""
