"""Carrying the last value set per key through an ordered event table.

For every event the state of a key is the last value set at or before it. A
window over the key alone would put a hot key (one request touched by a third
of all updates) into a single task, so the scan is split: events are cut into
chunks of the order column, each (key, chunk) is scanned on its own, and the
last value of every earlier chunk of the key is carried in from a much smaller
table of per-chunk summaries. This is a two-level parallel prefix scan of the
associative "last value set" operation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a chunk, in units of the order column (change ids).
DEFAULT_CHUNK = 1 << 14


def carry_last(
    events: DataFrame,
    key: str,
    order: str,
    setters: Mapping[str, Column],
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_after`` for every setter.

    ``setters[name]`` is a struct column holding the value set by an event, or
    null when the event does not set that value (a set null is a struct with a
    null field). ``_after`` is the last set struct up to and including the
    event, ``_before`` the last one strictly before it, both null when nothing
    was set yet. ``(key, order)`` must be unique.
    """
    ev = events.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    for name, setter in setters.items():
        ev = ev.withColumn(f"_set_{name}", setter)
    # The events often come from a join on the key, whose partitioning would also
    # serve the windows; dealing them out anew spreads a hot key's chunks.
    ev = ev.repartition(key, "_chunk")
    scan = Window.partitionBy(key, "_chunk").orderBy(order)
    upto = scan.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = scan.rowsBetween(Window.unboundedPreceding, -1)
    for name in setters:
        ev = ev.withColumn(f"_in_after_{name}", F.last(f"_set_{name}", ignorenulls=True).over(upto))
        ev = ev.withColumn(f"_in_before_{name}", F.last(f"_set_{name}", ignorenulls=True).over(prior))

    # Last value set inside each (key, chunk); max_by skips rows whose
    # ordering is null, i.e. events that set nothing.
    summary = ev.groupBy(key, "_chunk").agg(
        *[
            F.max_by(f"_set_{name}", F.when(F.col(f"_set_{name}").isNotNull(), F.col(order))).alias(
                f"_chunk_last_{name}"
            )
            for name in setters
        ]
    )
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        key,
        "_chunk",
        *[
            F.last(f"_chunk_last_{name}", ignorenulls=True).over(earlier).alias(f"_carry_{name}")
            for name in setters
        ],
    )
    out = ev.join(carried, [key, "_chunk"])
    for name in setters:
        out = out.withColumn(f"{name}_after", F.coalesce(f"_in_after_{name}", f"_carry_{name}"))
        out = out.withColumn(f"{name}_before", F.coalesce(f"_in_before_{name}", f"_carry_{name}"))
    drop = ["_chunk"] + [
        c for name in setters for c in (f"_set_{name}", f"_in_after_{name}", f"_in_before_{name}", f"_carry_{name}")
    ]
    return out.drop(*drop)


def last_set(events: DataFrame, key: str, order: str, setters: Mapping[str, Column]) -> DataFrame:
    """One row per key with ``<name>_last``: the struct set by the key's last
    event that sets it, or null. A plain aggregate, so partial aggregation
    keeps a hot key cheap."""
    return events.groupBy(key).agg(
        *[
            F.max_by(setter, F.when(setter.isNotNull(), F.col(order))).alias(f"{name}_last")
            for name, setter in setters.items()
        ]
    )
