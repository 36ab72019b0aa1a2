"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

The vocabulary becomes a trie whose edges lie in a distributed table.  Every word
walks it from the root as a state (word, position, node, edits); one join with the
edge table moves all states one level down, and a state that ends on another word
after one edit has found a neighbour.

Chains of nodes without a branch are one edge, so there are as many levels as
branches on a path and not as many as letters.  Words walk forwards and, spelled
backwards, through a second trie; either walk allows edits in the later half of
the word only.  Together they find every edit, and no walk fans out over the crowded
top of its trie.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import saved

LETTERS = "[A-Za-zÀ-ÿ]"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Factors of the prefix hashes, one for each direction.
BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def words_of(docs: DataFrame, letters: int = 1) -> DataFrame:
    """(doc_id, word, n): the runs of at least ``letters`` letters in whole texts, with A-Z in lower case.

    ``n`` counts a word in its document.  A NULL text has no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile(f"{LETTERS}{{{letters},}}")
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                words, counts, sizes = [], [], []
                for text in part.column(1):
                    found: Counter[str] = Counter()
                    for run, n in Counter(runs.findall(text.as_py() or "")).items():
                        found[run.lower() if run.isascii() else run.translate(LOWER)] += n
                    words += found
                    counts += found.values()
                    sizes.append(len(found))
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(part)), sizes)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(words, pa.string()), pa.array(counts, pa.int64())],
                                                 ["doc_id", "word", "n"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, word string, n long")


def _prefixes(words: DataFrame) -> DataFrame:
    """Each prefix of a word and of its reverse, the empty one left out.

    A node is the hash of its prefix; ``next`` is the code of the letter after it, 0 at the end.
    """
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                words = [w for w in batch.column(0).slice(at, 1000).to_pylist() for _ in BASES]
                texts = [w[::-1] if i % 2 else w for i, w in enumerate(words)]
                nodes, following = [], []
                for i, text in enumerate(texts):
                    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
                    nodes.append(np.cumsum(codes * np.cumprod(np.full(len(codes), BASES[i % 2]))))
                    following.append(np.append(codes[1:], np.uint64(0)))
                lengths = [len(text) for text in texts]
                which = np.repeat(np.arange(len(words)), lengths)
                positions = np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in lengths])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words).take(pa.array(which)), pa.array(texts).take(pa.array(which)),
                     pa.array(which % 2), pa.array(positions), pa.array(np.concatenate(nodes).view(np.int64)),
                     pa.array(np.concatenate(following).view(np.int64))], ["word", "text", "root", "position", "node", "next"])

    return words.select("word").mapInArrow(
        spell, "word string, text string, root long, position int, node long, next long")


def _edges(words: DataFrame) -> DataFrame:
    """The edges of both tries: (parent, first, label, child, ends, follows).

    Nodes are the prefixes at which words part or stop; the roots are 0 and 1.
    ``first`` is the first letter of the label, ``ends`` the word that stops at
    the child and ``follows`` the letters that can come after it.
    """
    prefixes = saved(_prefixes(words), "prefixes")
    nodes = (prefixes.groupBy("node").agg(F.min("next").alias("least"), F.max("next").alias("most"))
             .where("least <> most OR least = 0").select("node"))
    paths = prefixes.join(nodes, "node").groupBy("word", "text", "root").agg(
        F.array_sort(F.collect_list(F.struct("position", "node"))).alias("below"))
    top = F.struct(F.lit(0).alias("position"), F.col("root").alias("node"))
    above = F.concat(F.array(top), F.slice("below", F.lit(1), F.size("below") - 1))
    steps = paths.select("word", "text", F.explode(F.arrays_zip(above.alias("above"), "below")).alias("step")).select(
        "word", "text", "step.*")
    label = F.substring("text", F.col("above.position") + 1, F.col("below.position") - F.col("above.position"))
    edges = saved(steps.groupBy(F.col("above.node").alias("parent"), F.col("below.node").alias("child")).agg(
        F.min(label).alias("label"),
        F.min(F.when(F.col("below.position") == F.char_length("text"), F.col("word"))).alias("ends"))
        .withColumn("first", F.substring("label", 1, 1)), "edges")
    follows = edges.groupBy(F.col("parent").alias("child")).agg(
        F.array_join(F.array_sort(F.collect_set("first")), "").alias("follows"))
    return edges.join(follows, "child", "left")


def _rest(length: Column) -> Column:
    """The next letters of a state's word."""
    return F.substring("text", F.col("position") + 1, length)


def _step_down(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one edge further, with at most one edit on the way, and the word that ends there.

    An edit drops a letter or raises it to a later one.  The opposite edits lead
    from the neighbour back to the word, so nothing is lost.
    """
    size, half = F.char_length("label"), F.floor(F.char_length("text") / 2)

    def edited(length: Column) -> Column:
        """One edit turns the next ``length`` letters of the word into the label."""
        fits = (F.char_length(_rest(length)) == length) & (F.levenshtein(_rest(length), "label", 1) == 1)
        may_edit = (F.col("edits") == 0) & (F.col("position") + size >= half)
        return F.when(may_edit & fits, F.struct(length.alias("letters"), F.lit(1).alias("edits")))

    edits = [F.when(_rest(size) < F.col("label"), edited(size)), edited(size + 1)]
    same = F.when(_rest(size) == F.col("label"), F.struct(size.alias("letters"), "edits"))
    # The edge with the word's own next letter, and for an edit of that letter all others.
    own = states.join(edges, (F.col("node") == F.col("parent")) & (_rest(F.lit(1)) == F.col("first"))).withColumn(
        "moves", F.array_compact(F.array(same, *edits)))
    others = states.where((F.col("edits") == 0) & (F.col("position") >= half)).join(
        edges, (F.col("node") == F.col("parent")) & (_rest(F.lit(1)) != F.col("first"))
        & ((_rest(F.lit(1)) < F.col("first")) | F.startswith(F.substring("text", F.col("position") + 2, size), "label"))
    ).withColumn(
        "moves", F.array_compact(F.array(*edits)))
    moved = own.unionByName(others).select("word", "text", "position", "child", "ends", "follows",
                                           F.explode("moves").alias("move"))
    moved = moved.select("word", "text", (F.col("position") + F.col("move.letters")).alias("position"),
                         F.col("child").alias("node"), "move.edits", "ends", "follows")
    # A state after its edit lives on only where the trie has the word's next letter.
    done = F.col("position") == F.char_length("text")
    lives = F.when(done, F.col("ends").isNotNull()).otherwise(F.contains("follows", _rest(F.lit(1))))
    return moved.where((F.col("edits") == 0) | lives).drop("follows")


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near): all pairs of the given words that differ by one inserted, deleted or replaced code point.

    ``words`` holds each word once.  Every pair is returned both ways.
    """
    edges = saved(_edges(words), "trie")
    starts = F.explode(F.array(*[F.struct(text.alias("text"), F.lit(root).cast("long").alias("node"))
                                 for root, text in enumerate((F.col("word"), F.reverse("word")))]))
    states = words.select("word", starts.alias("start")).select(
        "word", "start.text", F.lit(0).alias("position"), "start.node", F.lit(0).alias("edits"))
    # All words meet in the top two levels.  Their edges are few whatever the size of the
    # vocabulary, one for each letter of the alphabet a node, so they are sent to every task.
    first = edges.where("parent IN (0, 1)")
    tops = [first, edges.join(F.broadcast(first.select(F.col("child").alias("parent"))), "parent", "left_semi")]
    left = F.char_length("text") - F.col("position")
    found = []
    while True:
        level = F.broadcast(tops[len(found)]) if len(found) < len(tops) else edges
        reached = saved(_step_down(states, level), "states")
        if reached.isEmpty():
            break
        found.append(reached.where(F.col("ends").isNotNull() & (left + F.col("edits") == 1)))
        states = reached.where(left + 1 > F.col("edits")).drop("ends")
    pairs = reduce(DataFrame.unionByName, found, reached).where(F.levenshtein("word", "ends", 1) == 1).select(
        "word", F.col("ends").alias("near")).distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def spelling_variants(words: DataFrame, letters: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Group words with their more frequent neighbours; ``words`` has rows (word, n), n being a count.

    Returns (word, n, n_near, form, form_n, root) for words of at least
    ``letters`` code points and ``least`` occurrences, the sum of n.  ``form`` is the most frequent
    neighbour, the first in code-point order among equals, if it is at least
    ``ratio`` (over 1) times as frequent as the word, else NULL.  ``root`` is reached by
    following forms to the last.  NULL words and other columns are ignored;
    repeated rows add up.
    """
    counts = saved(words.where(F.char_length("word") >= letters).groupBy("word").agg(F.sum("n").alias("n"))
                   .where(F.col("n") >= least), "vocabulary")
    pairs = neighbours(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    form_n = F.when(-F.col("best.order") >= ratio * F.col("n"), -F.col("best.order"))
    known = saved(counts.join(best, "word", "left").withColumn("form_n", form_n).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "form_n"), "forms")

    # Each round doubles the steps that a word has followed.
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(roots.join(ahead, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further IS NOT NULL").isEmpty():
            break
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
