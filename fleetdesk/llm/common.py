"""Small pieces the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetdesk.sources.tables import new_run_folder, table_path, write_table


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


#: Makes Spark remove an execution's shuffle files once it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so that later steps
    neither recompute it nor depend on the executors that made it. The shuffle files
    behind it are no longer needed then and are removed at once."""
    spark = df.sparkSession
    path = new_run_folder(spark, job)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        write_table(df, path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


#: Limits the bytes that one Arrow batch brings to Python.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

BATCH_BYTES = 4 << 20


def map_texts(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | T.StructType) -> DataFrame:
    """``df.mapInArrow`` for rows with long texts. By default a batch holds 10,000 of them, in buffers
    that grow by doubling on both sides, and an executor keeps that memory for the rest of its life.
    Here a batch ends at ``BATCH_BYTES``. The limit stays set in the session, since the caller runs the
    plan later; a session that has its own keeps that."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_LIMIT, None) is None:
        conf.set(_BATCH_LIMIT, str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def join_shuffled(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the corpus, without a broadcast. Spark judges a table by
    its compressed files, even where one row becomes hundreds, and would send it whole through the driver."""
    return left.join(right.hint("merge"), on, how)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def int_array(values: list[int]) -> Column:
    """A constant array. One text literal, which Spark folds, plans much faster than
    thousands of number literals."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")
