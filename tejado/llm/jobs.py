"""Jobs that run the operators over stored tables: functions of a session and the folder of the tables."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.llm import (bpe, html_extraction, license_scan, line_dedup, mixing, near_dedup, neighbours,
                        quality_rules, rank_bpe, toxicity, whitening)
from tejado.llm.common import with_library
from tejado.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"


def quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """Text rules, perplexity band and verdict for every document."""
    return quality_rules.assess(read_table(spark, tables, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lang", "bits", "low", "high")


def mixing_job(spark: SparkSession, tables: str) -> DataFrame:
    """What each document gives to a mix of all sources with weights 1, 2, 3."""
    return mixing.mix_report(read_table(spark, tables, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def tokens_job(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its tokens and of the text decoded from them."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return _token_digests(read_table(spark, tables, "documents"), bpe.codec_functions(with_library(spark), path)[2])


def _token_digests(docs: DataFrame, encode_and_decode: Callable) -> DataFrame:
    encoded = docs.select("doc_id", encode_and_decode("text").alias("text"))
    return encoded.select("doc_id", (F.length("text.tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("text.tokens", 256).alias("ids_sha256"),
                          F.sha2(F.col("text.decoded").cast("binary"), 256).alias("decoded_sha256"))


def repeated_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without lines that repeat elsewhere, with the number of lines before and dropped."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", "text")


def licenses_job(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices found in every document."""
    return license_scan.scan_licenses(read_table(spark, tables, "documents")).withColumnRenamed("id", "doc_id")


def main_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return html_extraction.extract_main_text(pages).select(
        "row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is marked as held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables, "labels").filter(~held_out).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(read_table(spark, tables, "documents"), labels).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def neighbours_job(spark: SparkSession, tables: str) -> DataFrame:
    """Five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, tables, "embeddings"), lambda key: key % 50 == 0) \
        .withColumnRenamed("id", "vec_id")


def whitening_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's places along the main components, one row for each component."""
    whitened = whitening.whiten(read_table(spark, tables, "embeddings"))
    places = whitened.select("*", F.posexplode("whitened").alias("at", "place"))
    return places.select(F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), "n", "deviation",
                         F.col("place").alias("whitened"), F.get("explained", "at").alias("explained"), "identity_error")


def rank_tokens_job(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Token count of every document by a file of ranks, with digests of its tokens and of the bytes decoded from them."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return _token_digests(read_table(spark, tables, "documents"), rank_bpe.codec_functions(with_library(spark), path)[2])
