"""Token counts of a unigram vocabulary without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word; a Viterbi
pass carries the best score and its piece count only.  Ties go as in the
tokenizer: among equal scores at a position, the piece that starts first wins.
Pieces hold the word mark at their start only, so words are counted on their own
and a worker remembers the counts of words it has seen.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1_000_000  # about 120 MB a worker


class UnigramCounter(dict):
    """Number of pieces in the best segmentation of a word, by word."""

    def __init__(self, scores: dict[str, float]) -> None:
        """``scores``: log probability by piece.  A character no piece covers counts as its UTF-8 bytes."""
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece in scores if len(piece) == 1}
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        text = MARK + word
        best, pieces = [0.0] + [float("-inf")] * len(text), [0] * (len(text) + 1)
        at = 0  # positions up to here are final

        def unknown(upto: int) -> None:
            """A character without a piece of its own can always be taken alone."""
            for i in range(at, upto):
                if text[i] not in self.single and best[i] + self.unknown > best[i + 1]:
                    best[i + 1], pieces[i + 1] = best[i] + self.unknown, pieces[i] + len(text[i].encode())

        for last, (length, score) in self.automaton.iter(text):  # by end, longest first
            if last > at:
                unknown(last)
                at = last
            score += best[last + 1 - length]
            if score > best[last + 1]:
                best[last + 1], pieces[last + 1] = score, pieces[last + 1 - length] + 1
        unknown(len(text))
        if len(self) < CACHED_WORDS:
            self[word] = pieces[-1]
        return pieces[-1]


@lru_cache(maxsize=1)
def counter(model_file: str) -> UnigramCounter:
    """Counter for the pieces and scores of a SentencePiece model file; kept while the worker lives."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return UnigramCounter({model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))})


def with_token_count(docs: DataFrame, model_file: str | None = None, name: str = "n_tokens") -> DataFrame:
    """Add the token count of the whole text.  NULL, empty and blank texts have none."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = counter(model_file)
        for texts in batches:
            yield pd.Series([sum(map(words.__getitem__, (t or "").split())) for t in texts], dtype="int64")

    return docs.withColumn(name, count(F.col("text")))
