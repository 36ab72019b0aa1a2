"""Long repeated byte strings, found with run-length compressed indexes.

Each shard of the corpus is sorted into a Burrows-Wheeler transform, of which only
the runs of equal bytes matter: repetitive text has few of them.  Where two runs
meet, the suffixes on either side are sampled, and the length they share is the
longest match of both.  From the samples the matching statistic of every other byte
follows: it is one less than that of the byte before, unless a sample is longer.
Streaming these statistics through the texts marks each match of ``size`` bytes.

Shards are made by content, so a text meets only the shards that can hold its
matches.  Every window of ``size`` bytes has an anchor, the smallest hash of the
short byte groups inside it, and equal windows have equal anchors.  Windows whose
anchor occurs once are unique and go nowhere; stretches of the others are dealt out
by their anchor.  Equal stretches are sent once, with their number of copies.  Where
one anchor has too many different stretches for a shard, these become texts
themselves and are dealt out by anchors of another hash function.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wardflow.llm.common import saved

GROUP = 32  # bytes in the groups that anchors are chosen from
STRETCH = 4096  # most windows in a stretch
SHARD_BYTES = 1_000_000  # of different stretches in one index, and most for one anchor
HASHES = 8  # hash functions to choose anchors by
PIECE = 1 << 18  # bytes hashed at once
MIX = np.uint64(0x9E3779B97F4A7C15)
FOUND = "key binary, start long, windows int, anchor long, again boolean, digest binary, copies long"


def _pieces(lengths: list[int], size: int) -> Iterator[list[tuple[int, int, int]]]:
    """Parts (text, start, end) of texts of at least ``size`` bytes, about PIECE bytes at a time.

    Parts of one text overlap so that each window lies in one of them.
    """
    held, n = [], 0
    for row, length in enumerate(lengths):
        for start in range(0, length - size + 1, PIECE):
            end = min(length, start + PIECE + size - 1)
            held.append((row, start, end))
            n += end - start
            if n >= PIECE:
                yield held
                held, n = [], 0
    if held:
        yield held


def _stretches(data: np.ndarray, lengths: np.ndarray, size: int, salt: int) -> tuple[np.ndarray, ...]:
    """(first byte, windows, anchor, again) of the stretches of windows with one anchor in texts that lie in a row.

    ``again`` tells that the anchor occurs at several places of the stretch.
    """
    groups, width = data.astype(np.uint64) + np.uint64(salt * 256 + 1), 1
    while width < GROUP:
        groups = (groups[:-width] * MIX + groups[width:]) * MIX
        groups ^= groups >> np.uint64(29)
        width *= 2
    # The place in the low bits makes the first of equal groups the least one.
    places = np.uint64((1 << int(len(data)).bit_length()) - 1)
    least, width, span = (groups & ~places) | np.arange(len(groups), dtype=np.uint64), 1, size - GROUP + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    windows = lengths - size + 1
    text_first = np.cumsum(windows) - windows
    window = np.arange(windows.sum()) + np.repeat(np.cumsum(lengths) - lengths - text_first, windows)
    at = (least[window] & places).astype(np.int64)
    anchor = groups[at].view(np.int64)
    edge = np.append(True, anchor[1:] != anchor[:-1])
    edge[text_first] = True
    first = np.flatnonzero(edge)
    count = np.diff(np.append(first, len(anchor)))
    cuts = -(-count // STRETCH)
    first = np.repeat(first, cuts) + STRETCH * (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts))
    count = np.diff(np.append(first, len(anchor)))
    return window[first], count, anchor[first], at[first] != at[first + count - 1]


def _find_stretches(texts: DataFrame, size: int, salt: int) -> DataFrame:
    """The stretches of texts (key, text, copies), each with a digest of its bytes."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                keys, texts, copies = batch.slice(at, 500).columns
                views = [memoryview(text.as_buffer()) for text in texts]
                for parts in _pieces([len(view) for view in views], size):
                    data = np.concatenate([np.frombuffer(views[row][start:end], np.uint8) for row, start, end in parts])
                    rows, starts, ends = np.array(parts).T
                    first, count, anchor, again = _stretches(data, ends - starts, size, salt)
                    begin = np.cumsum(ends - starts) - (ends - starts)
                    part = np.searchsorted(begin, first, "right") - 1
                    view, row = memoryview(data), pa.array(rows[part])
                    digests = [xxh3_128_digest(view[i:i + n + size - 1])
                               for i, n in zip(first.tolist(), count.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [keys.take(row), pa.array(first - begin[part] + starts[part]), pa.array(count.astype(np.int32)),
                         pa.array(anchor), pa.array(again), pa.array(digests, pa.binary()), copies.take(row)],
                        [field.split()[0] for field in FOUND.split(", ")])

    return texts.where(F.octet_length("text") >= size).select("key", "text", "copies").mapInArrow(find, FOUND)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The suffixes of a sequence in order, if no suffix starts another.

    They are ranked by prefixes of doubling length; only ties are sorted again.
    """
    n, base = len(symbols), int(symbols.max(initial=0)) + 2
    width = max(1, int(62 / np.log2(base)))
    padded, key = np.append(symbols + 1, np.zeros(width, np.int64)), np.zeros(n, np.int64)
    for i in range(width):
        key = key * base + padded[i:i + n]
    order = np.argsort(key)
    rank, rows, key = np.zeros(n + 1, np.int64), np.arange(n), key[order]
    while True:
        # Rows with one key share the number of their first row; those alone are in place.
        fresh = np.append(True, key[1:] != key[:-1])
        rank[order[rows]] = rows[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        tied = ~(fresh & np.append(fresh[1:], True))
        rows = rows[tied]
        if not len(rows):
            return order
        suffixes = order[rows]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + width, n)]
        sort = np.argsort(key)
        order[rows], key = suffixes[sort], key[sort]
        width *= 2


def matching_statistics(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For each byte of the joined texts the longest match of at least ``size`` bytes that also starts elsewhere.

    Returns these lengths, less being 0 or the rest of such a match, the start of
    each text, and the number of runs in the index.  A text is followed by one
    byte that is in no match.
    """
    lengths = np.array([len(text) for text in texts])
    ends = np.cumsum(lengths + 1) - 1
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    symbols = data.astype(np.int64) + len(texts)
    symbols[ends] = np.arange(len(texts))  # every text ends with a symbol of its own
    order = suffix_order(symbols)
    before = symbols[order - 1]
    run_end = np.flatnonzero(before[1:] != before[:-1])
    above, below = order[run_end], order[run_end + 1]
    room = np.minimum(*(ends[np.searchsorted(ends, side)] - side for side in (above, below)))
    near = np.flatnonzero(room >= size)
    for at in (size - 1, size // 2, size // 4):  # most pairs differ at one of these
        near = near[data[above[near] + at] == data[below[near] + at]]
    above, below, room = above[near], below[near], room[near]
    shared, going, step = np.zeros(len(above), np.int64), np.arange(len(above)), 64
    padded = np.append(data, np.zeros(step, np.uint8))
    while len(going):
        a, b = ((side[going] + shared[going])[:, None] + np.arange(step) for side in (above, below))
        same = padded[a] == padded[b]
        whole = same.all(axis=1)
        shared[going] += np.where(whole, step, np.argmin(same, axis=1))
        going = going[whole & (shared[going] < room[going])]
    shared = np.minimum(shared, room)
    reach = np.zeros(len(data), np.int64)
    for side in (above, below):
        np.maximum.at(reach, side[shared >= size], (side + shared)[shared >= size])
    return np.maximum(np.maximum.accumulate(reach) - np.arange(len(data)), 0), ends - lengths, len(run_end) + 1


def _search_shards(stretches: DataFrame, shards: int, size: int) -> DataFrame:
    """(digest, spans): the windows of each stretch (anchor, digest, copies, text) that occur elsewhere."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, copies, texts = [], [], []
        for batch in batches:
            for held, column in zip((digests, copies, texts), batch.columns, strict=True):
                held += column.to_pylist()
        if not texts:
            return
        longest, starts, _ = matching_statistics(texts, size)
        spans = []
        for text, start, n in zip(texts, starts.tolist(), copies, strict=True):
            # A stretch with copies matches them as a whole.
            match = np.ones(len(text), bool) if n > 1 else longest[start:start + len(text)] >= size
            edges = np.flatnonzero(np.diff(np.concatenate([[0], match[:len(text) - size + 1], [0]]))).reshape(-1, 2)
            spans.append([{"at": a, "n": b - a} for a, b in edges.tolist()])
        kind = pa.list_(pa.struct([("at", pa.int64()), ("n", pa.int64())]))
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(spans, kind)], ["digest", "spans"])

    return stretches.repartition(shards, "anchor").select("digest", "copies", "text").mapInArrow(
        search, "digest binary, spans array<struct<at:long,n:long>>").where(F.size("spans") > 0)


def _cut(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The bytes of the wanted stretches, each cut from the text where it was first seen."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = [(s["anchor"], s["digest"], s["copies"],
                         text.as_buffer()[s["start"]:s["start"] + s["windows"] + size - 1].to_pybytes())
                        for text, stretches in zip(*batch.slice(at, 200).columns, strict=True)
                        for s in stretches.as_py()]
                anchor, digest, copies, text = zip(*rows, strict=True) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), pa.array(digest, pa.binary()), pa.array(copies, pa.int64()),
                     pa.array(text, pa.binary())], ["anchor", "digest", "copies", "text"])

    lists = wanted.groupBy("first.key").agg(F.collect_list(
        F.struct("first.start", "first.windows", "anchor", "digest", "copies")).alias("stretches"))
    return texts.join(lists, "key").select("text", "stretches").mapInArrow(
        cut, "anchor long, digest binary, copies long, text binary")


def repeated_windows(texts: DataFrame, size: int, salt: int = 0) -> DataFrame:
    """(key, start, windows): runs of windows of ``size`` bytes that occur elsewhere in texts (key, text, copies)."""
    found = saved(_find_stretches(texts, size, salt), "stretches")
    again = found.groupBy("anchor").agg(F.sum("copies").alias("n"), F.max("again").alias("again")).where("n > 1 OR again")
    found = saved(found.join(again.select("anchor"), "anchor"), "repeated-stretches")
    different = found.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start", "windows")).alias("first"))
    stretches = saved(_cut(texts, different, size), "stretch-texts")
    size_of = F.sum(F.octet_length("text"))
    crowded = saved(stretches.groupBy("anchor").agg(size_of.alias("bytes")).where(F.col("bytes") > SHARD_BYTES),
                    "crowded-anchors").select("anchor")
    split = salt + 1 < HASHES and not crowded.isEmpty()
    dealt = stretches.join(crowded, "anchor", "left_anti") if split else stretches
    spans = _search_shards(dealt, -(-(dealt.agg(size_of).first()[0] or 0) // SHARD_BYTES) or 1, size)
    if split:
        parts = stretches.join(crowded, "anchor", "left_semi").select(F.col("digest").alias("key"), "text", "copies")
        spans = spans.unionByName(repeated_windows(parts, size, salt + 1).groupBy(F.col("key").alias("digest")).agg(
            F.collect_list(F.struct(F.col("start").alias("at"), F.col("windows").alias("n"))).alias("spans")))
    return found.join(saved(spans, "spans"), "digest").select("key", "start", F.explode("spans").alias("span")).select(
        "key", (F.col("start") + F.col("span.at")).alias("start"), F.col("span.n").alias("windows"))


def remove_repeated_bytes(docs: DataFrame, size: int = 400) -> DataFrame:
    """Remove each byte in a string of ``size`` bytes that also starts anywhere else: (doc_id, kept, n_bytes, n_removed, n_spans).

    Texts are taken as UTF-8; ``kept`` holds the remaining bytes and ``n_spans``
    counts the removed runs.  Strings are judged on the input, so a passage that
    repeats is removed everywhere, and strings never cross documents.  A NULL text
    is empty.  Each row is a text of its own, also where rows or ids repeat or are
    NULL.  Other columns are ignored.
    """
    key = F.encode(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64("text")), "UTF-8")
    docs = docs.select("doc_id", key.alias("key"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    spans = repeated_windows(docs.select("key", "text", F.lit(1).cast("long").alias("copies")), size)
    cuts = spans.groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("cuts"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                kept, counts = [], []
                for text, cuts in zip(part.column(1), part.column(2), strict=True):
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    gone = np.zeros(len(data) + 1, bool)
                    for cut in cuts.as_py() or ():
                        gone[cut["start"]:cut["start"] + cut["windows"] + size - 1] = True
                    kept.append(data[~gone[:-1]].tobytes())
                    counts.append((len(data), int(gone.sum()), int(np.count_nonzero(gone[:-1] & ~gone[1:]))))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts, strict=True))],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.join(cuts, "key", "left").select("doc_id", "text", "cuts").mapInArrow(
        remove, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
