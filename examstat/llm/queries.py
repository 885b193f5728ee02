"""The operators over the tables of a folder, as ``query(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examstat.llm import (
    bit_mixing,
    contamination,
    language,
    line_dedup,
    main_text,
    mixing,
    quality,
    repeated_spans,
    sharding,
    similar_texts,
    warc,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(read(spark, folder, "pages"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under the context-mixing model."""
    return bit_mixing.score_documents(read(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Index of the WARC archives written from all pages."""
    return warc.archive_pages(read(spark, folder, "pages"))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to lines that earlier documents hold."""
    return line_dedup.line_digests(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix to target weights takes of every document."""
    return mixing.words_taken(read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    return quality.judge_documents(read(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.document_languages(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return contamination.find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Component of similar documents that every document belongs to."""
    return similar_texts.similar_documents(read(spark, folder, "documents"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.document_shards(read(spark, folder, "documents"))


def repeated_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to long word sequences that occur earlier."""
    return repeated_spans.span_digests(read(spark, folder, "documents"))
