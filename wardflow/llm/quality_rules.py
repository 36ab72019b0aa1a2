"""Quality rules as a learned decision list.

Sequential covering reads labelled text statistics and learns one rule at a
time.  A rule is a conjunction of thresholds that is grown on one part of the
remaining rows, pruned on the other and kept while it is precise there.  The
result is an ordered ``CASE WHEN`` expression anyone can read and edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_upper")
SHARES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
}
#: Labelled rows that a list is learned from at most, about; more do not change thresholds of this few features.
LABELLED_ROWS = 20_000


def text_counts(text: str) -> tuple[int, ...]:
    """The counts named in ``COUNTS``, over the whole text.

    Words are runs without ASCII white space.  Repeat words lie in a three-word
    window found twice or more.  Lines without a word are not counted.
    """
    data = text.encode()
    words = data.split()
    n = len(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    codes = dict.fromkeys(words)
    for code, word in enumerate(codes):
        codes[word] = code
    repeated = 0
    if n > 3:
        ids = np.fromiter(map(codes.__getitem__, words), np.int64, n)
        pairs = np.unique(ids[:-1] * len(codes) + ids[1:], return_inverse=True)[1]
        _, window, times = np.unique(pairs[:-1] * len(codes) + ids[2:], return_inverse=True, return_counts=True)
        again = np.zeros(n + 2, bool)
        again[2:n] = times[window] > 1
        repeated = int((again[:n] | again[1:n + 1] | again[2:]).sum())
    letters = np.frombuffer(data, np.uint8)
    return (n, len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), len(codes),
            int(((letters >= 65) & (letters <= 90)).sum()))


def with_text_counts(docs: DataFrame, text: str = "text", name: str = "counts") -> DataFrame:
    """Add a struct column of the text counts; a NULL text counts as empty."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(t or "") for t in texts], columns=list(COUNTS), dtype="int64")

    return docs.withColumn(name, counts(F.col(text)))


def shares(counts: str = "counts") -> dict[str, Column]:
    """Ratios that the rules test; zero where there is nothing to divide by."""
    return {name: F.coalesce(F.try_divide(F.col(f"{counts}.{a}"), F.col(f"{counts}.{b}")), F.lit(0.0))
            for name, (a, b) in SHARES.items()}


def fails_base(counts: str = "counts") -> Column:
    """Rejected before any rule: under 50 words, or over half of them in repeated windows."""
    words = F.col(f"{counts}.n_words")
    return (words < 50) | (100 * F.col(f"{counts}.n_repeat_words") > 50 * words)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, features: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows[condition.holds(features[condition.feature][rows])]
    return rows


def _grow(features: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, most: int) -> Rule:
    """Add the threshold with the largest information gain until no good row is covered."""
    rule: Rule = ()
    while len(rule) < most and not bad[rows].all():
        hits, best = bad[rows].sum(), (0.0, None)
        base = np.log2(hits / len(rows))
        for name, column in features.items():
            values = column[rows]
            order = np.argsort(values, kind="stable")
            ranked, ones = values[order], np.cumsum(bad[rows][order])
            cuts = np.flatnonzero(ranked[1:] > ranked[:-1])
            for above, n, p in ((False, cuts + 1, ones[cuts]), (True, len(rows) - cuts - 1, hits - ones[cuts])):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(p > 0, p * (np.log2(p / n) - base), 0)
                if len(gain) and gain.max() > best[0]:
                    at = int(gain.argmax())
                    cut = (ranked[cuts[at]] + ranked[cuts[at] + 1]) / 2
                    best = (float(gain[at]), Condition(name, above, float(cut)))
        if best[1] is None:
            break
        rule += (best[1],)
        rows = _covered(rule[-1:], features, rows)
    return rule


def learn_decision_list(features: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9,
                        conditions: int = 3, least: int = 5, seed: int = 7) -> list[Rule]:
    """Ordered rules that describe bad rows.  No bad rows, or only such, give no rules."""
    bad = np.asarray(bad, bool)
    rows, rules = np.random.default_rng(seed).permutation(len(bad)), []
    if bad.all():
        return rules
    while bad[rows].sum() >= least:
        grow, prune = rows[len(rows) // 3:], rows[:len(rows) // 3]
        if not bad[grow].any():
            break
        rule = _grow(features, bad, grow, conditions)

        def worth(candidate: Rule) -> float:
            hit = bad[_covered(candidate, features, prune)]
            return (2 * hit.sum() - len(hit)) / max(len(hit), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        held, covered = bad[_covered(rule, features, prune)], _covered(rule, features, rows)
        if not rule or len(covered) < least or not len(held) or held.mean() < precision:
            break
        rules.append(rule)
        rows = np.setdiff1d(rows, covered, assume_unique=True)
        rows = np.random.default_rng(seed + len(rules)).permutation(rows)
    return rules


def first_rule(rules: list[Rule], columns: dict[str, Column]) -> Column:
    """Number (from 1) of the first rule that a row meets, or NULL."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for c in rule:
            met = met & (columns[c.feature] > c.threshold if c.above else columns[c.feature] <= c.threshold)
        verdict = F.when(met, F.lit(number)).otherwise(verdict)
    return verdict


def learn_from_labels(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn the list from labels (doc_id, quality 0 or 1) of documents that pass the base rules.

    Above ``rows`` labels, a sample of about that many is drawn by a hash of the
    doc_id.  Rows with a NULL label are left out.
    """
    labelled = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
    share = max(1, -(-labelled.count() // rows))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("doc_id", "quality")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    known = (with_text_counts(texts).where(~fails_base())
             .select((F.col("quality") == 0).alias("bad"), *[c.alias(k) for k, c in shares().items()]).toPandas())
    return learn_decision_list({k: known[k].to_numpy(float) for k in SHARES}, known["bad"].to_numpy(bool))


def judge(docs: DataFrame, rules: list[Rule], name: str = "verdict") -> DataFrame:
    """Add a struct column: the counts, base_failed, the first rule met (or NULL) and kept."""
    counted = with_text_counts(docs, name="_counts")
    rule = first_rule(rules, shares("_counts"))
    verdict = F.struct(F.col("_counts").alias("counts"), fails_base("_counts").alias("base_failed"),
                       rule.alias("rule"), (~fails_base("_counts") & rule.isNull()).alias("kept"))
    return counted.withColumn(name, verdict).drop("_counts")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that neither the base rules nor the learned list reject, with all their columns."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    judged = judge(packed.withColumn("text", F.col("document.text")), learn_from_labels(docs, labels))
    return judged.where("verdict.kept").select("document.*")
