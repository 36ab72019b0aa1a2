"""Near-duplicate documents by SimHash fingerprints, compared in bit-sliced form.

A fingerprint has one bit for each bit position that is set in more than half
of the hashes of a document's word shingles.  Two fingerprints link when they
differ in at most ``radius`` bits.

Equal fingerprints collapse to one row first, so exact copies cost nothing.
The rest are brought together by every pair of 16-bit quarters: two
fingerprints that differ in at most two bits agree on two quarters at least.
Inside such a bucket the bits are stored as planes, one machine word holding
one bit of 64 fingerprints, and carry-save adders count the differing bits of
many pairs at once.  Blocks in which every pair is beyond the radius are
dropped.  Buckets over ``TILE`` rows are split into pairs of tiles, so no task
holds an unbounded bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from wardflow.llm.common import saved
from wardflow.llm.components import connected_components

QUARTER = 16
TILE = 4096  # fingerprints of a bucket compared in one piece
QUERIES = 256  # of them at a time
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_words(words: list[bytes], shingle: int, seed: int) -> int:
    """Signed 64-bit fingerprint of lower-cased words; no words give zero."""
    if not words:
        return 0
    if len(words) < shingle:
        grams: Iterator[bytes] = iter([b" ".join(words)])
        n = 1
    else:
        n = len(words) - shingle + 1
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(seed)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):  # a long text needs no more memory than this many hashes
        part = hashes[at:at + 65536].astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3, seed: int = 42, text: str = "text",
                     name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint as a long column.  NULL and blank texts get zero."""

    @F.pandas_udf(T.LongType())
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_words((t or "").encode().lower().split(), shingle, seed) for t in texts],
                         dtype="int64")

    return docs.withColumn(name, fingerprint(F.col(text)))


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """Bit matrix (query, fingerprint) of the pairs that differ in at most ``radius`` bits.

    ``planes`` holds bit i of all fingerprints in row i.  The counters start so
    that they overflow exactly when a pair exceeds the radius.
    """
    size = (radius + 1).bit_length()
    start = (1 << size) - 1 - radius
    live = np.arange(planes.shape[1])
    shape = (len(queries), len(live))
    counter = [np.full(shape, FULL if start >> i & 1 else 0, np.uint64) for i in range(size)]
    over = np.zeros(shape, np.uint64)
    far = np.full(shape, FULL, np.uint64)
    for bit in range(0, 64, 2):
        first, second = (np.where(queries[:, None] >> np.uint64(i) & np.uint64(1), FULL, np.uint64(0))
                         ^ planes[i][live] for i in (bit, bit + 1))
        # Carry-save adder: two difference planes and the lowest counter plane in, sum and carry out.
        either = first ^ second
        carry = (first & second) | (either & counter[0])
        counter[0] = counter[0] ^ either
        for i in range(1, size):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        over |= carry
        if bit % 8 == 6:
            keep = (over != FULL).any(axis=0)
            if not keep.all():  # every pair of these blocks is beyond the radius
                live, over = live[keep], over[:, keep]
                counter = [c[:, keep] for c in counter]
                if not len(live):
                    break
    far[:, live] = over
    return ~far


def tile_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links among distinct fingerprints: at most one row for each of them."""
    n = len(values)
    values = np.sort(values.view(np.uint64))
    blocks = -(-n // 64)
    planes = np.zeros((64, blocks * 8), np.uint8)
    for bit in range(64):
        packed = np.packbits((values >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), bitorder="little")
        planes[bit, :len(packed)] = packed
    planes = planes.view("<u8")
    label = np.arange(n)
    for at in range(0, n, QUERIES):
        near = within_radius(values[at:at + QUERIES], planes, radius)
        near = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, :n]
        for row in np.flatnonzero(near.sum(axis=1, dtype=np.int64) > 1):
            groups = np.unique(label[near[row].view(bool)])
            if len(groups) > 1:
                label[np.isin(label, groups)] = groups[0]
    moved = label != np.arange(n)
    return values[moved].view(np.int64), values[label[moved]].view(np.int64)


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within the radius (two at most)."""
    if not 0 <= radius <= 2:
        raise ValueError("two shared quarters are only certain for a radius of at most 2")
    distinct = saved(prints.select("fingerprint").where("fingerprint IS NOT NULL").distinct(), "fingerprints")
    masks = [sum(0xFFFF << QUARTER * q for q in pair) for pair in combinations(range(4), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    buckets = distinct.select("fingerprint", F.inline(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
        for i, m in enumerate(signed)])))
    large = (buckets.groupBy("part", "bits").count().where(F.col("count") > TILE)
             .select("part", "bits", F.ceil(F.col("count") / TILE).alias("tiles")))
    tiled = (buckets.join(large, ["part", "bits"], "left")
             .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .select("part", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "fingerprint"))
    keys = ["part", "bits", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            ends = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            starts, ends = np.append(0, ends), np.append(ends, len(keys))
            several = ends - starts > 1
            found = [tile_links(values[i:j], radius) for i, j in zip(starts[several], ends[several], strict=True)]
            a, b = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held = None
        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64)
                                    for i in range(5)])
            rows = rows if held is None else np.concatenate([held, rows])
            if len(rows):
                last = np.flatnonzero((rows[:, :4] != rows[-1, :4]).any(axis=1))
                cut = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
                if cut:
                    yield links(rows[:cut, :4], rows[:cut, 4].copy())
                held = rows[cut:]
        if held is not None and len(held):
            yield links(held[:, :4], held[:, 4].copy())

    return tiled.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included.  Documents without words share fingerprint zero and
    link like any others.  A repeated row is returned as often as it occurs.  A
    NULL doc_id never names a group; a group of such rows alone has a NULL
    component.
    """
    prints = saved(with_fingerprint(docs.select("doc_id", "text"), shingle, seed).drop("text"), "prints")
    return prints.join(_group_names(prints, radius), "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id")


def _group_names(prints: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, component_id): the smallest doc_id of each fingerprint's group."""
    groups = connected_components(fingerprint_links(prints, radius))
    least = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
             .join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    names = least.groupBy("component").agg(F.min("least").alias("component_id"))
    return least.join(names, "component").select("fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest doc_id, and of repeated rows the first.

    All columns stay as they are; rows whose doc_id is NULL count as larger than any other.
    """
    columns = docs.columns
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"))
    rows = saved(with_fingerprint(packed.select("document", F.col("document.text").alias("text")), shingle, seed)
                 .select("document", "fingerprint", F.monotonically_increasing_id().alias("row")), "printed")
    small = rows.select("fingerprint", "row", F.col("document.doc_id").alias("doc_id"))
    groups = connected_components(fingerprint_links(small, radius)).withColumnRenamed("node", "fingerprint")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = (small.groupBy("fingerprint").agg(F.min(order).alias("first"))
             .join(groups, "fingerprint", "left")
             .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").getField("row").alias("row")))
    return rows.join(first, "row", "left_semi").select("document.*")
