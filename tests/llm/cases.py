"""Small made-up corpora for the tests: invented words with copies, repeats and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, count long, start int"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(1, 7))) for _ in range(n))


def corpus() -> list[tuple]:
    """Clean texts, exact and near copies, shared passages, and NULL, empty, blank, short and repetitive ones."""
    shared = prose(1, 45)
    texts = [prose(i, 60 + i) for i in range(10, 22)]
    texts += [texts[0], texts[0] + " end", texts[1].upper(), f"{prose(30, 70)}\n{shared} {prose(31, 30)}",
              f"{shared} {prose(32, 60)}", f"{prose(33, 60)}\n\n{shared}", None, "", " \n\t ", "one", "two words",
              "again and " * 80, "Ünïcode ÄÖ éè " * 5 + prose(40, 50), prose(41, 4000), " x y " + prose(42, 19)]
    rows = [(i, t, "xx", "src", len(t or ""), "other", 1, 2) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, prose(50, 60), None, None, None, None, None, None)]
