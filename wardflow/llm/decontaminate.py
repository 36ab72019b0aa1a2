"""Benchmark decontamination: find test n-grams in training texts and remove what holds them.

Test items become a hash set of n-grams.  Each training text is scanned once,
window by window: the hash of the window's words is looked up in the set and a
hit is verified word by word.  The set is broadcast when its measured size
allows it and joined by shuffle otherwise.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import ascii_lower

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_WORDS = 20_000_000  # words in the n-gram set, about 300 MB; larger sets are joined by shuffle


def normal_words(text: Column) -> Column:
    """Words of ASCII letters and digits and of all other characters, A-Z lower-cased.  NULL has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def test_ngrams(benchmark: DataFrame, n: int = 10) -> DataFrame:
    """Distinct n-grams of the items: size, hash, words and the sorted item_ids that hold them.

    An item of fewer than n words is one n-gram of its own length; one without
    words, or without an item_id, has none.
    """
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("words")).where(
        "size(words) > 0 AND item_id IS NOT NULL")
    size = F.least(F.size("words"), F.lit(n))
    grams = items.select("item_id", size.alias("size"), F.col("words").alias("all"),
                         F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("start"))
    return (grams.select("item_id", "size", F.slice("all", F.col("start"), F.col("size")).alias("gram"))
            .groupBy("size", "gram").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
            .select("size", _hash_of("gram", F.lit(0), n).alias("hash"), "gram", "items"))


def _hash_of(words: str, start: Column, size: int) -> Column:
    """Hash of ``size`` words from a position; words beyond the end do not count."""
    return F.xxhash64(*[F.get(F.col(words), start + i) for i in range(size)])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """(doc_id, start, size, items) for each window of a document that is a test n-gram."""
    grams = test_ngrams(benchmark, n)
    sizes = {r["size"]: r["count"] for r in grams.groupBy("size").count().collect()}  # n rows at most
    if sum(size * count for size, count in sizes.items()) <= BROADCAST_WORDS:
        grams = F.broadcast(grams)
    # The outer form keeps the optimizer from splitting each text again for an extra filter.
    windows = docs.select("doc_id", normal_words(F.col("text")).alias("words")).select(
        "doc_id", "words", F.posexplode_outer("words").alias("start", "word"))
    keys = [F.struct(F.lit(size).alias("size"), _hash_of("words", F.col("start"), size).alias("hash"))
            for size in sorted(sizes)]
    if len(keys) > 1:
        windows = windows.select("doc_id", "words", "start", F.explode(F.array(*keys)).alias("key"))
        size, hashed = F.col("key.size"), F.col("key.hash")
    else:
        only = keys[0] if keys else F.struct(F.lit(n).alias("size"), F.lit(0).cast("long").alias("hash"))
        size, hashed = only.getField("size"), only.getField("hash")
    # A window takes only its own words along, so that a shuffle grows with the text and not with its square.
    windows = windows.select("doc_id", "start", size.alias("size"), hashed.alias("hash"),
                             F.slice("words", F.col("start") + 1, size).alias("gram"))
    return windows.join(grams, ["size", "hash", "gram"]).select("doc_id", "start", "size", "items")


def contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit and the items found.

    ``n_hit`` counts the words inside any window found, each once.  ``items`` is
    the sorted array of item_ids, empty for a clean document.  Rows that repeat
    a doc_id share the hits of all of them.
    """
    hits = benchmark_hits(docs, benchmark, n).dropDuplicates(["doc_id", "start", "size"])
    before = Window.partitionBy("doc_id").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    found = (hits.withColumn("fresh", fresh).groupBy(F.col("doc_id").alias("hit_id"))
             .agg(F.sum("fresh").alias("n_hit"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    sized = docs.select("doc_id", F.size(normal_words(F.col("text"))).cast("long").alias("n_words"))
    return (sized.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast(found.schema["items"].dataType)).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """The documents in which no test n-gram of n words occurs, with all their columns.

    Items of fewer words remove nothing: a word or two are no sign of a leak.
    ``contamination`` reports them.
    """
    hits = benchmark_hits(docs, benchmark, n).where(F.col("size") == n).select(F.col("doc_id").alias("_hit_id")).distinct()
    return docs.join(hits, F.col("doc_id").eqNullSafe(F.col("_hit_id")), "left_anti")


def cut_contaminated_spans(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """Remove only the matching spans: (doc_id, text) with the remaining normalised words joined by a space."""
    hits = benchmark_hits(docs, benchmark, n).select(
        F.col("doc_id").alias("hit_id"), F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("at"))
    cut = hits.groupBy("hit_id").agg(F.collect_set("at").alias("cut"))
    words = docs.select("doc_id", "text", normal_words(F.col("text")).alias("words"))
    kept = F.filter("words", lambda word, at: ~F.array_contains("cut", at))
    return words.join(cut, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.array_join(kept, " ")).alias("text"))
