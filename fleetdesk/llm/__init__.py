"""Operators for preparing text corpora for language-model training."""

from pyspark import cloudpickle as _cloudpickle

# Tasks receive these modules with their functions, so workers need no install.
_cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["llm"]))
