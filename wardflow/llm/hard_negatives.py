"""Hard negatives: for an anchor and each of its positives, rows of other labels that score a little lower.

Rows are dealt into shards of bounded size.  Each shard gets an inverted
multi-index: one codebook for either half of the vectors, whose pairs of
centres form cells.  Anchors stream through every shard.  A heap over the two
lists of half scores visits the cells by the highest score that a row in them can
reach, and a search stops once no unvisited cell can change its answer.  The
results are therefore exact, and no table of all scores is built.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import saved

SHARD_ROWS = 16_384
CENTRES = 16  # in each of the two codebooks
SAMPLE = 4096  # rows of a shard from which its codebooks are fitted
BLOCK = 1024  # rows scored at once
SCALE = 256
HITS = "anchor_id long, positive_id long, positive_score long, found_id long, found_score long"


def _codebook(points: np.ndarray) -> np.ndarray:
    """Centres of a bounded sample of points, by k-means."""
    draw = np.random.default_rng(0)
    sample = points[draw.permutation(len(points))[:SAMPLE]]
    centres = sample[:CENTRES].copy()
    for _ in range(5):
        near = _nearest(sample, centres)
        for k in np.unique(near):
            centres[k] = sample[near == k].mean(axis=0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(axis=1) - 2 * points @ centres.T, axis=1)


class MultiIndex:
    """Exact search by inner product over rows (id, label, vector)."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.half = vectors.shape[1] // 2
        self.centres, self.radii = [], []
        cells = np.zeros(len(ids), np.int64)
        for part in (vectors[:, :self.half], vectors[:, self.half:]):
            centres = _codebook(part)
            near = _nearest(part, centres)
            radii = np.zeros(len(centres))
            np.maximum.at(radii, near, np.linalg.norm(part - centres[near], axis=1))
            cells = cells * len(centres) + near
            self.centres.append(centres)
            self.radii.append(radii)
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cells[order], np.arange(len(self.centres[0]) * len(self.centres[1]) + 1))

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """(highest score possible, cell) for all cells, by falling score."""
        tops = [centres @ part + radii * np.linalg.norm(part) for part, centres, radii in zip(
            (query[:self.half], query[self.half:]), self.centres, self.radii, strict=True)]
        left, right = (np.argsort(-top) for top in tops)
        highest = lambda i, j: (-(tops[0][left[i]] + tops[1][right[j]]), i, j)
        heap = [highest(0, 0)]
        while heap:
            score, i, j = heapq.heappop(heap)
            yield 1e-3 - score * (1 + math.copysign(1e-9, -score)), int(left[i] * len(right) + right[j])
            if j + 1 < len(right):
                heapq.heappush(heap, highest(i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, highest(i + 1, 0))

    def search(self, anchor: int, label: int, query: np.ndarray, windows: list[tuple[float, float]], k: int,
               same: bool) -> list[list[tuple[int, int]]]:
        """For each window of scores (lowest, highest) the first k rows (id, score) in it, the anchor left out.

        ``same`` asks for rows of the same label, else for those of others.
        Higher scores come first, then smaller ids.
        """
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        waiting, n = [], 0
        for highest, cell in chain(self.cells(query), [(-math.inf, -1)]):
            if n >= BLOCK or cell < 0:
                rows = np.concatenate([np.zeros(0, np.int64), *waiting])
                rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != anchor)]
                ids = np.append(ids, self.ids[rows])
                scores = np.append(scores, self.vectors[rows] @ query)
                waiting, n = [], 0
                safe = scores[scores > highest]
                if all(highest < low or np.count_nonzero((safe >= low) & (safe <= high)) >= k for low, high in windows):
                    break
            if cell >= 0:
                waiting.append(np.arange(self.starts[cell], self.starts[cell + 1]))
                n += len(waiting[-1])
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            first = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
            whole = np.clip(scores[first], -2.0**63, 2.0**63 - 1024).astype(np.int64)
            found.append(list(zip(ids[first].tolist(), whole.tolist(), strict=True)))
        return found


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors in whole steps of 1/SCALE, filled with zeros up to one width."""
    sizes = np.diff(column.offsets.to_numpy())
    width = width or max(2, int(sizes.max(initial=0)))
    out = np.zeros((len(sizes), width))
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row, inside = np.repeat(np.arange(len(sizes)), sizes), at < width
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    out[row[inside], at[inside]] = values[inside]
    return out


def _search(rows: DataFrame, anchors: DataFrame, shards: int, k: int, percent: tuple[int, int] | None) -> DataFrame:
    """The first k hits of each anchor in each shard.

    Without ``percent`` they are rows of the same label, else rows of other labels
    whose score lies between these percentages of a positive's, for each positive.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, index = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1)])
            edges = [0, *(np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1).tolist(), len(batch)]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if keys[0, start] != shard:
                    shard, held, index = keys[0, start], [], None
                if not keys[1, start]:
                    held.append(part)
                    continue
                if not held and index is None:
                    continue
                if index is None:
                    data = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    index, held = MultiIndex(data.column(2).to_numpy(), data.column(3).to_numpy(),
                                             _matrix(data.column(4))), []
                hits = []
                queries = _matrix(part.column(4), index.vectors.shape[1])
                for anchor, label, query, positives in zip(
                        part.column(2).to_pylist(), part.column(3).to_pylist(), queries,
                        part.column(5).to_pylist(), strict=True):
                    positives = positives or [{"id": None, "score": None}]
                    windows = [(-math.inf, math.inf) if percent is None else
                               (-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in positives]
                    for p, found in zip(positives, index.search(anchor, label, query, windows, k, percent is None),
                                        strict=True):
                        hits += [(anchor, p["id"], p["score"], *hit) for hit in found]
                columns = zip(*hits, strict=True) if hits else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 [field.split()[0] for field in HITS.split(", ")])

    nothing = F.lit(None).cast("array<struct<id:long,score:long>>")
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(0).alias("asks"), "vec_id",
                        "label", "embedding", nothing.alias("positives"))
    asked = anchors.select(F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"),
                           F.lit(1).alias("asks"), "vec_id", "label", "embedding",
                           F.col("positives") if percent else nothing.alias("positives"))
    return (dealt.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
            .mapInArrow(search, HITS))


def _first(hits: DataFrame, keys: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc("found_score"), "found_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from rows (vec_id, embedding, label).

    Anchors are the rows whose vec_id is divisible by ``every``.  A score is the
    inner product of two vectors in whole steps of 1/256, rounded down; above
    2**53 it is rounded to double precision.  An anchor's positives are its first
    rows of the same label, and a positive's hard negatives the first rows of other
    labels with ``least`` to ``most`` percent of its score.  Higher scores come
    first, then smaller ids.

    Rows with a NULL id, label, vector or component, or a component that is not
    finite, take no part.  Of rows that repeat an id the least in (label, vector)
    counts.  Shorter vectors are filled with zeros.  Other columns are ignored.
    """
    number = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(number).select(F.col("vec_id").cast("long").alias("vec_id"),
                                     F.struct(F.col("label").cast("long").alias("label"), "embedding").alias("row"))
    rows = saved(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    anchors = rows.where(F.col("vec_id") % every == 0)
    shards = -(-rows.count() // SHARD_ROWS) or 1
    near = saved(_first(_search(rows, anchors, shards, positives, None), ["anchor_id"], positives), "positives")
    lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(
        F.struct(F.col("found_id").alias("id"), F.col("found_score").alias("score"))).alias("positives"))
    hits = _search(rows, anchors.join(lists, "vec_id"), shards, negatives, (least, most))
    return _first(hits, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("found_score").alias("negative_score"))
