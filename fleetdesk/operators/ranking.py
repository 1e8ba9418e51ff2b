"""Gap-free numbering and positions within groups, without a single-task window.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id`` leaves gaps. Instead the rows are range
partitioned on the order key (the range bounds come from a sample of the whole
key, so a hot value of the leading column is split by the following ones),
sorted inside each partition and given their ordinal there. The count of each
partition, one row per partition, is summed into offsets and broadcast back.

The ranged, numbered rows are checkpointed to the shared folder before they
are used. The range sample is seeded by the RDD it runs on, so a second
evaluation of the plan could pick other bounds; reading the checkpoint, the
partition counts and the ordinals always agree, also when work is recomputed
after a lost executor.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetdesk.sources.tables import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _range_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def consecutive_numbers(
    df: DataFrame,
    order_cols: Sequence[str],
    out_col: str,
    start: int | Column | Callable[[int], int] = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` numbering the rows start, start + 1, ... in ``order_cols``
    order. The order key must be unique; the numbers then do not depend on how
    the input is partitioned. ``start`` may be a function that gives the first number for
    the count of rows, such as a reservation from a shared counter."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = _range_partitions(df, partitions)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_ordinal", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_ordinal"), 33)
    # One row per range partition, so the broadcast side is bounded by n.
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    if callable(start):
        start = start(ranged.count())
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(out_col, (start_col + F.col("_before") + F.col("_ordinal").bitwiseAND(_LOW_BITS)).cast("long"))
        .drop("_ordinal", "_part", "_before")
    )


def positions_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``, the 1-based position of each row within its group in
    ``order_cols`` order. Equivalent to ``row_number()`` over a window
    partitioned by the group, but a hot group is spread over many tasks."""
    numbered = consecutive_numbers(df, [*group_cols, *order_cols], "_global", partitions=partitions)
    firsts = numbered.groupBy(*group_cols).agg(F.min("_global").alias("_first"))
    return (
        numbered.join(firsts, list(group_cols))
        .withColumn(out_col, (F.col("_global") - F.col("_first") + 1).cast("int"))
        .drop("_global", "_first")
    )
