"""fleetdesk: a rental fleet's maintenance desk and damage billing on Spark.

Subpackages: ``sources`` (schemas and readers), ``functions`` (column
expressions), ``operators`` (DataFrame operators), ``plans`` (queries and
jobs over a table folder) and ``streaming`` (continuous jobs).
"""
