"""Corpus jobs over the tables of a data folder: each applies one operator and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import (byte_repeats, chat, decontaminate, html_text, packing, quality_rules, secrets, simhash,
                            substrings, token_counts, warc)
from wardflow.llm.common import table
from wardflow.sources.sinks import new_run_dir


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages of ten words, and in which items."""
    found = decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token pieces, packed into sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the base rules and the learned decision list keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.learn_from_labels(docs, table(spark, data_dir, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.judge(docs, rules).select(
        "doc_id", *[F.col(f"verdict.counts.{c}") for c in counts], "verdict.base_failed", "verdict.rule",
        "verdict.kept")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret-like string of each document, judged; its hash stands for the value."""
    return secrets.scan_secrets(table(spark, data_dir, "documents")).select(
        "doc_id", F.sha2("value", 256).alias("value_sha256"), F.col("length").cast("long").alias("length"),
        "occurrences", "probability", "is_secret")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each record."""
    pages = table(spark, data_dir, "pages")
    path = new_run_dir(spark, "llm/archives")
    warc.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path, payload=False).select(
        F.when(F.col("record_id") != "", F.col("record_id")).cast(kind).alias("page_id"), "payload_bytes",
        "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document under the unigram vocabulary."""
    return token_counts.with_token_count(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered turn by turn."""
    return chat.format_conversations(table(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_main_text(table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of twenty words that also start earlier in the corpus."""
    kept = substrings.remove_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without any string of 400 bytes that also starts elsewhere in the corpus."""
    kept = byte_repeats.remove_repeated_bytes(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
