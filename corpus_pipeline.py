"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, folder), works on all documents that the one before it
kept, and returns the documents with the same columns; the last returns their tokens.
``folder`` holds the tables that stages consult: labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetdesk.llm.common import read_corpus_table, stored, tokenizer_path
from fleetdesk.llm.decontaminate import benchmark_overlaps
from fleetdesk.llm.jaccard import similar_documents
from fleetdesk.llm.piece_tokens import encode_pieces
from fleetdesk.llm.quality import resample
from fleetdesk.llm.secret_scan import redact_secrets


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that a draw towards good text selects."""
    drawn = resample(docs, read_corpus_table(spark, folder, "labels")).filter("selected")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once if its row
    is repeated."""
    kept = similar_documents(docs, size=5, similarity=0.8).filter("doc_id = component_id")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = benchmark_overlaps(docs, read_corpus_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of every secret."""
    return redact_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids, with their digests and count."""
    return encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"), keep_ids=True)


STAGES = [
    ("quality", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written before the next reads it."""
    docs = read_corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
