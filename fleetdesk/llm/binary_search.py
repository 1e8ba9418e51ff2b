"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments, each indexed on its own. Two codes that differ in at most
m * (r + 1) - 1 bits agree in one of their m segments up to r bits. So the search
looks up segments with 0, then 1, then 2 changed bits and so on, verifies what it
finds, and a query is done once its k-th distance lies within the bound.

Only pairs that may beat a query's k-th distance so far leave the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetdesk.llm.common import int_array, join_shuffled, stored

SEGMENT_BITS = 16


def sign_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, code): the signs of a vector's numbers, ``SEGMENT_BITS`` to a segment. Null
    numbers count as 0; rows without id or vector are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            length = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            positive = pc.fill_null(pc.greater(vectors.flatten(), 0), False).to_numpy(zero_copy_only=False)
            # Every vector starts a new segment, and an empty one has a segment too.
            ends = np.cumsum(np.maximum(1, -(-length // SEGMENT_BITS)))
            offsets = np.concatenate([[0], ends])
            shift = offsets[:-1] * SEGMENT_BITS - (np.cumsum(length) - length)
            bits = np.zeros(offsets[-1] * SEGMENT_BITS, bool)
            bits[np.arange(len(positive)) + np.repeat(shift, length)] = positive
            segments = np.packbits(bits).view(">u2").astype(np.int32)
            codes = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(segments))
            yield pa.RecordBatch.from_pydict({"id": batch.column(0), "code": codes})

    present = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
    return present.select(F.col(id_col).cast("long"), vector_col).mapInArrow(run, "id long, code array<int>").distinct()


def _segments(df: DataFrame, code: str) -> DataFrame:
    return df.select("*", F.posexplode(code).alias("_part", "_value"))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest other ids of each query: query_id, rank, neighbor_id, distance in
    bits; ties by the smaller id. ``codes`` and ``queries`` are (id, code) with codes of
    equal length; codes of another length are not compared.

    Equal codes are searched once and stand for their ``k`` + 1 smallest ids, so a code
    that a third of all rows share costs no more than any other."""
    by_id = Window.partitionBy("code").orderBy("id")
    members = stored(codes.withColumn("_n", F.row_number().over(by_id)).filter(F.col("_n") <= k + 1), "code-members")
    classes = members.groupBy("code").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    index = stored(_segments(classes, "code"), "code-index")
    asked = stored(queries.select("id", F.col("code").alias("query")), "code-queries")
    parts = (index.agg(F.max("_part")).first()[0] or 0) + 1
    most = parts * SEGMENT_BITS
    waiting = stored(asked.select("query", F.lit(most).alias("worst")).distinct(), "code-waiting")
    tasks = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    apart = [F.bit_count(F.get("query", F.lit(i)).bitwiseXOR(F.get("code", F.lit(i)))) for i in range(parts)]
    distance = reduce(add, [F.coalesce(bits, F.lit(0)) for bits in apart])
    found = None
    nearest = Window.partitionBy("query").orderBy("distance", "first")
    for radius in range(SEGMENT_BITS + 1):
        flips = [sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)]
        # Few waiting queries may lie in one file, and each becomes thousands of probes.
        probes = _segments(waiting.repartition(tasks, "query"), "query").select(
            "query", "worst", "_part", F.explode(int_array(flips)).alias("_flip"), "_value"
        )
        probes = probes.select("query", "worst", "_part", F.col("_value").bitwiseXOR(F.col("_flip")).alias("_value"))
        new = (
            join_shuffled(probes, index, ["_part", "_value"])
            .filter((F.size("query") == F.size("code")) & (distance <= F.col("worst")))
            .select("query", "code", "first", "n", distance.alias("distance"))
        )
        every = new if found is None else found.unionByName(new)
        ranked = every.distinct().withColumn("_place", F.row_number().over(nearest)).filter(F.col("_place") <= k + 1)
        found = stored(ranked.drop("_place"), "code-found")
        reached = found.withColumn("_have", F.sum("n").over(nearest)).filter(F.col("_have") > k)
        kth = reached.groupBy("query").agg(F.min("distance").alias("_kth"))
        waiting = stored(
            join_shuffled(waiting.select("query"), kth, "query", "left")
            .filter(F.col("_kth").isNull() | (F.col("_kth") > F.size("query") * (radius + 1) - 1))
            .select("query", F.coalesce("_kth", F.lit(most)).alias("worst")),
            "code-waiting",
        )
        if waiting.isEmpty():
            break
    rank = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    near = join_shuffled(asked.withColumnRenamed("id", "query_id"), found, "query")
    return (
        join_shuffled(near, members.select("code", F.col("id").alias("neighbor_id")), "code")
        .filter("neighbor_id != query_id")
        .withColumn("rank", F.row_number().over(rank))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "neighbor_id", "distance")
    )
