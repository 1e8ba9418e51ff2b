"""Corpus queries over a table folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdesk.llm.binary_search import nearest_codes, sign_codes
from fleetdesk.llm.chats import render_chats
from fleetdesk.llm.common import read_corpus_table, stored, tokenizer_path
from fleetdesk.llm.decontaminate import benchmark_overlaps
from fleetdesk.llm.jaccard import similar_documents
from fleetdesk.llm.language import identify_languages, learn_languages
from fleetdesk.llm.lexical import rank_documents
from fleetdesk.llm.passages import remove_passages
from fleetdesk.llm.piece_tokens import encode_pieces
from fleetdesk.llm.quality import resample
from fleetdesk.llm.repeats import remove_repeats
from fleetdesk.llm.secret_scan import scan_secrets
from fleetdesk.llm.warc import read_warc, write_warc
from fleetdesk.sources.tables import new_run_folder


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, spans and a digest of the base spans."""
    return scan_secrets(read_corpus_table(spark, folder, "documents"))


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Nine tenths of the documents fit for training, drawn with a preference for those most
    like good text."""
    return resample(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "labels"), share=0.9)


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids and decoded text, as counts and digests."""
    return encode_pieces(read_corpus_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.filter(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations without the snapshots that longer ones start with, as chat text."""
    return render_chats(read_corpus_table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, also with a few words replaced."""
    return benchmark_overlaps(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors, by sign bits, of every vector whose id is divisible by 100."""
    codes = stored(sign_codes(read_corpus_table(spark, folder, "embeddings")), "vector-codes")
    return nearest_codes(codes, codes.filter(F.col("id") % 100 == 0))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives and read back: sizes, digests and what refers to what."""
    archives = new_run_folder(spark, "warc")
    manifest = write_warc(read_corpus_table(spark, folder, "pages"), archives)
    return read_warc(manifest, archives)


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a similarity of 0.9 or more between their three-word shingles."""
    return similar_documents(read_corpus_table(spark, folder, "documents"), size=3, similarity=0.9)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 50-byte strings of earlier ones, and a digest of the rest."""
    return remove_repeats(read_corpus_table(spark, folder, "documents")).drop("kept")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    return rank_documents(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of 35 words or more that stand
    elsewhere too, and a digest of the others."""
    return remove_passages(read_corpus_table(spark, folder, "documents")).drop("kept")
