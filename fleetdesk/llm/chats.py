"""Collapse of cumulative chat snapshots, and rendering of what remains.

Logs often hold a conversation several times, each time with more turns. Every turn
gets a hash of all turns up to it; a conversation whose last hash also occurs inside
a longer one is a snapshot of that one and goes. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetdesk.llm.common import stored
from fleetdesk.operators.ranking import positions_in_group

#: Turns in one rendered part, and in one step of the running hashes.
PART_TURNS = 64

#: Two independent 64-bit hashes, so that equal prefixes can be told by equal values.
_SEEDS = {"_a": 1, "_b": 2}


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their position in the conversation, from 1, and its part."""
    distinct = (
        turns.filter(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", "role", "text")
        .distinct()
        .withColumn("_tie", F.xxhash64("role", F.col("text").isNull(), "text"))
    )
    placed = positions_in_group(distinct, ["conv_id"], ["turn", "_tie", "role", "text"], "_at")
    return placed.withColumn("part", F.floor((F.col("_at") - 1) / PART_TURNS).cast("int"))


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, _at, _a, _b): hashes of the conversation up to each turn. Parts are
    hashed on their own first, so a very long conversation is spread over many tasks."""
    content = ("_at", "role", F.col("role").isNull(), "text", F.col("text").isNull())
    hashed = turns.select("conv_id", "part", "_at", *(F.xxhash64(F.lit(s), *content).alias(c) for c, s in _SEEDS.items()))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        hashed.groupBy("conv_id", "part")
        .agg(*(F.bit_xor(c).alias(c) for c in _SEEDS))
        .select("conv_id", "part", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"_before{c}") for c in _SEEDS))
    )
    inside = Window.partitionBy("conv_id", "part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        hashed.select("conv_id", "part", "_at", *(F.bit_xor(c).over(inside).alias(c) for c in _SEEDS))
        .join(before, ["conv_id", "part"])
        .select("conv_id", "_at", *(F.col(c).bitwiseXOR(F.col(f"_before{c}")).alias(c) for c in _SEEDS))
    )


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """conv_id of every conversation that no longer one starts with; of equal
    conversations the smallest id."""
    ends = prefixes.groupBy("conv_id").agg(F.max("_at").alias("_end"))
    marked = prefixes.join(ends, "conv_id")
    inner = marked.filter("_at < _end").select("_at", *_SEEDS).distinct()
    whole = marked.filter("_at = _end").groupBy("_at", *_SEEDS).agg(F.min("conv_id").alias("conv_id"))
    return whole.join(inner, ["_at", *_SEEDS], "left_anti").select("conv_id")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(
        F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("<|end|>\n")
    )


def render_chats(turns: DataFrame) -> DataFrame:
    """Maximal conversations as training text: conv_id, part, n_turns, text.

    A part holds up to ``PART_TURNS`` turns; the parts of a conversation, in order, are
    its whole text. Turns go by turn number, nulls first, equal numbers by role and
    text. Identical rows count once. A null role reads ``unknown``, a null text is empty.
    Rows without conv_id belong to no conversation and are left out."""
    numbered = stored(_numbered_turns(turns), "chat-turns")
    kept = maximal_conversations(_prefix_hashes(numbered))
    return (
        numbered.join(kept, "conv_id", "left_semi")
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(F.struct("_at", render_turn(F.col("role"), F.col("text")).alias("line")))).alias("_lines"))
        .select("conv_id", "part", F.size("_lines").alias("n_turns"), F.array_join("_lines.line", "").alias("text"))
    )
