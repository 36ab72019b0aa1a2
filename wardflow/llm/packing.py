"""Best-fit packing of tokenised documents into training sequences.

A sequence has a capacity vector: tokens, documents and attention cost (the sum
of squared piece lengths).  All pieces of one length have the same demand
vector, so the packing is decided on the table of piece counts by length, which
never has more rows than a sequence has tokens.  Pieces are then dealt to the
decided places by their rank within their length, in Spark.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import saved

CACHED_CHUNKS = 500_000  # tokenised words that a worker remembers, about 85 MB
SEPARATORS = re.compile("[\x1c-\x1f]")  # white space to Python, symbols to the tokenizer
PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most; an attention cost of tokens squared never binds."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048


class _WordTokens(dict):
    """Token ids, as little-endian 32-bit words, of chunks without white space.

    The tokenizer drops white space and never merges across it, so the ids of a
    text are those of its chunks in order.  It lower-cases and composes
    characters first, which leaves lower-case Latin chunks as they are: those
    skip that step.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, normalizers

        self.encode = Tokenizer.from_file(path).encode
        plain = Tokenizer.from_file(path)
        plain.normalizer = normalizers.Sequence([])
        self.encode_plain = plain.encode

    def __missing__(self, chunk: str) -> bytes:
        encode = self.encode
        if max(chunk) <= "\xFF" and "<|" not in chunk:
            if chunk[-1] in ",." and chunk[:-1].isalpha():  # letters and marks part; only the letters are kept
                return self[chunk[:-1]] + self[chunk[-1]]
            if chunk != (lower := chunk.lower()):
                return self[lower]
            encode = self.encode_plain
        ids = np.asarray(encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < CACHED_CHUNKS:
            self[chunk] = ids
        return ids

    def text(self, text: str) -> bytes:
        if SEPARATORS.search(text):
            return np.asarray(self.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> _WordTokens:
    """Kept while the worker lives, so later tasks find the words of earlier ones."""
    return _WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, size: int = 2048) -> DataFrame:
    """Tokenise each document, add the end token and cut it into pieces of at most ``size`` tokens.

    Returns doc_id, piece (from 0), start, length and the CRC-32 of the piece's
    ids.  A NULL or empty text is the end token alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(tokenizer_file)
        end = np.asarray([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for at, text in enumerate(batch.column(1)):
                ids = tokens.text(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start:start + 4 * size]
                    rows.append((at, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            at, piece, start, length, crc = np.asarray(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(crc)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, PIECES.format(id=kind))


def plan_sequences(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int, int, int]]:
    """Vector best fit over piece counts by length, longest first.

    Of the open kinds of sequence that can take a piece, the one with the least
    weighted norm of residual capacities after taking it is filled first; a new
    kind is opened only when none can.  Returns places (length, first rank,
    ranks, first sequence, pieces a sequence, offset): pieces of a length are
    numbered from 0, and consecutive ranks fill a sequence before the next.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weight = np.array([1.0, 1e-3, 1e-3]) / full  # tokens decide; the others break ties and bound
    free: list[np.ndarray] = []  # residual capacities of each open kind
    first: list[int] = []  # its sequences are numbered from here
    many: list[int] = []
    places, sequences = [], 0
    for length in sorted(counts, reverse=True):
        need, left, rank = np.array([length, 1, length * length], float), counts[length], 0
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of an empty sequence")
        while left:
            at = -1
            if free:
                rest = np.array(free) - need
                norm = np.where((rest >= 0).all(axis=1), ((rest * weight) ** 2).sum(axis=1), np.inf)
                at = int(norm.argmin())
                at = at if np.isfinite(norm[at]) else -1
            if at < 0:  # no open sequence takes it: open as many as the rest of this length fills
                fits = int((full // need).min())
                free.append(full.copy())
                first.append(sequences)
                many.append(-(-left // fits))
                sequences += many[-1]
                at = len(free) - 1
            fits = int((free[at] // need).min())
            whole = min(many[at], left // fits)
            used, each = (whole, fits) if whole else (1, left)
            if used < many[at]:  # the rest of this kind stays as it is
                free.append(free[at].copy())
                first.append(first[at] + used)
                many.append(many[at] - used)
            places.append((length, rank, used * each, first[at], each, int(capacity.tokens - free[at][0])))
            rank, left = rank + used * each, left - used * each
            free[at], many[at] = free[at] - each * need, used
            if free[at][0] < 1 or free[at][1] < 1 or free[at][2] < 1:
                for column in (free, first, many):
                    del column[at]
    return places


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add sequence_id and offset to pieces that have a length; every piece is placed once, without gaps.

    ``pieces`` must be stored, since it is read twice: once for the counts by
    length and once to deal the pieces out.  Ranks are counted in salted groups,
    so a length that a third of all pieces share is spread over many tasks.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    salts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    groups = rows.groupBy("length", "_salt").count()
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = saved(groups.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))), "piece-counts")
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(
        plan_sequences(counts, capacity),
        "length long, first_rank long, ranks long, first_sequence long, each long, place long")
    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    ranked = (rows.withColumn("_rank", F.row_number().over(within) - 1)
              .join(groups.drop("count"), ["length", "_salt"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    # One row for each (length, kind of sequence): bounded by the tokens of a sequence, not by the pieces.
    return (ranked.join(F.broadcast(places), "length")
            .where((F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("first_rank") + F.col("ranks")))
            .withColumn("_rank", F.col("_rank") - F.col("first_rank"))
            .select(*[F.col(f"`{c}`") for c in columns],
                    (F.col("first_sequence") + F.floor(F.col("_rank") / F.col("each"))).alias("sequence_id"),
                    (F.col("place") + F.col("_rank") % F.col("each") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenise, cut and pack documents; see ``token_pieces`` and ``pack``."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(saved(token_pieces(docs, tokenizer_file, size=capacity.tokens), "pieces"), capacity)
