"""Main text of web pages by deducing the template that the pages of a host share.

A markup token is a tag with the containers around it.  Tokens that occur equally
often on the same pages of a host form an equivalence class; classes large and
frequent enough are the template.  The texts between template tokens are its
slots, nested as the containers are.  Slots of menus, notices and the like around
the article are template parts by their names.  Of the others, those are dropped
whose text stays the same from page to page.

Occurrence vectors are compared by a combined hash that partial aggregation
builds, and a page is joined only with the dropped slots that occur on it, so a
host that holds a third of all pages, each with markup of its own, needs no task
of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardflow.llm.common import saved

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTAINERS = frozenset("html head body header nav main article section aside footer div ul ol dl table form menu dialog "
                       "figure fieldset select button title".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img kbd label mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
#: Containers whose slots are never main text, by tag and by a word of their class, id or role.
OUTSIDE = frozenset("head title nav header footer aside form menu dialog select button fieldset".split())
OUTSIDE_NAMES = frozenset("ad ads advert adverts advertisement banner cookie cookies consent notice sidebar menu nav "
                          "navbar navigation breadcrumb breadcrumbs header footer comment comments disqus share social "
                          "related promo sponsor sponsored popup modal newsletter subscribe".split())
#: Words that say nothing about a container beside those above, as in ``comments-area``.
NEUTRAL_NAMES = frozenset("area bar bottom box block container content global group inner item left links list main "
                          "outer page primary right secondary section site top widget wrap wrapper".split())
ARTICLE = re.compile(r"(?:^|/)(?:article|main)\b")
LEAST_TOKENS, LEAST_PAGES = 3, 2  # of an equivalence class that is part of a template


def segments(html: str) -> Iterator[tuple[str, str, bool]]:
    """(token, text up to the next one, whether the token starts a block) in page order.

    A token is the path of open containers and the tag, as ``html/body/article>p``.
    Digits in names count as 0, so numbered names are one token.
    """
    path: list[tuple[str, str]] = []
    token, block, end = ">", True, 0
    for found in MARKUP.finditer(html):
        yield token, html[end:found.start()], block
        end, block = found.end(), False
        tag = (found[3] or "").lower()
        if not tag:  # comments, scripts and declarations end no block
            continue
        block = tag not in INLINE
        if tag in CONTAINERS:
            if found[2]:
                at = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
                if at is not None:
                    del path[at:]
            else:
                names = " ".join(a or b or c for a, b, c in NAMES.findall(found[4])) if found[4] else ""
                label = ".".join(sorted(set(re.findall(r"[a-z]+", re.sub(r"\d+", " ", names.lower())))))
                path.append((tag, f"{tag}.{label}" if label else tag))
        token = "/".join(name for _, name in path) + ">" + found[2] + tag
    yield token, html[end:], block


@lru_cache(maxsize=50_000)
def outside(slot: str) -> bool:
    """Whether a slot lies in a menu, notice or other part around the main text.

    Names of the page, main part and article themselves say nothing, as in
    ``<body class="right-sidebar">``.  Other containers count by their names only if
    every word that says something does so: ``cookie-banner-wrap`` is a notice and
    ``related-work`` is not.  A form may hold the article, and an article may have a header.
    """
    parts = [part.split(".") for part in slot.split("/")]
    marked = [at for at, (tag, *_) in enumerate(parts) if tag in ("article", "main")]
    for at, (tag, *names) in enumerate(parts):
        if tag in ("html", "body", "main", "article"):
            continue
        holds, inner = bool(marked) and at < marked[-1], bool(marked) and at > marked[0]
        if tag in OUTSIDE and not (holds and tag == "form" or inner and tag == "header"):
            return True
        telling = set(names) - NEUTRAL_NAMES - ({"header"} if inner else set())
        if telling and telling <= OUTSIDE_NAMES:
            return True
    return False


def slot_of(token: str) -> str:
    """The slot that a text after a token fills: that of the containers around it."""
    return token.partition(">")[0]


def page_tokens(html: str) -> dict[str, tuple[int, int, int]]:
    """Per token: how often it occurs, the characters after it, and a hash of them."""
    found: dict[str, tuple[int, int, int]] = {}
    for token, text, _ in segments(html):
        times, chars, mark = found.get(token, (0, 0, 0))
        text = text.strip()
        found[token] = (times + 1, chars + len(text), mark ^ xxh64_intdigest(text, times) if text else mark)
    return found


def main_text(html: str, dropped: frozenset[str]) -> str:
    """Text of all slots but the dropped ones and those around the main text.

    One line a block, character references decoded, white space as one space.  On
    a page with an article, or a main part, only its slots count.
    """
    blocks: list[tuple[list[str], list[str]]] = [([], [])]
    marked = False
    for token, text, block in segments(html):
        slot = slot_of(token)
        inside, usable = ARTICLE.search(slot) is not None, not outside(slot)
        marked = marked or inside and usable
        if block:
            blocks.append(([], []))
        elif token.endswith(">br"):
            text = " " + text
        if usable and slot not in dropped:
            blocks[-1][inside].append(text)
    lines = (" ".join(unescape("".join(block[marked])).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def constant_slots(vectors: DataFrame) -> DataFrame:
    """(host, slot) of the template slots whose text is the same on every page.

    ``vectors`` has a row for each token of a host.  A class of tokens belongs to
    the template when it has ``LEAST_TOKENS`` tokens on ``LEAST_PAGES`` pages.
    Inside an article a slot is dropped only if it is on most pages of the host,
    with different articles; elsewhere, unless nothing else would be left.
    """
    @F.udf("string")
    def kind(slot):
        return "outside" if outside(slot) else "article" if ARTICLE.search(slot) else "rest"

    classes = (vectors.where(F.col("pages") >= LEAST_PAGES).groupBy("host", "vector").agg(F.count("*").alias("n"))
               .where(F.col("n") >= LEAST_TOKENS).withColumn("template", F.lit(True)).drop("n"))
    slots = (vectors.join(classes, ["host", "vector"], "left")
             .groupBy("host", F.substring_index("token", ">", 1).alias("slot"))
             .agg(F.max(F.coalesce("template", F.lit(False))).alias("template"), F.max("pages").alias("pages"),
                  F.max((F.col("chars") > 0) & ~F.col("constant")).alias("varied"), F.max("differs").alias("differs"))
             .withColumn("same", F.col("template") & ~F.col("varied")).withColumn("kind", kind("slot")))
    slots = saved(slots, "slots")
    hosts = slots.groupBy("host").agg(F.max("pages").alias("all_pages"),
                                      F.max((F.col("kind") == "rest") & ~F.col("same")).alias("others"))
    article = (F.col("kind") == "article") & F.col("differs") & (F.col("pages") * 2 > F.col("all_pages"))
    return (slots.where("same AND kind <> 'outside'").join(hosts, "host")
            .where(article | (F.col("kind") == "rest") & F.col("others")).select("host", "slot"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of (page_id, url, html).

    A NULL or empty html gives an empty text.  Pages without a host in their url
    share one template.  Pages of equal html count once when templates are deduced, so a
    page keeps its text when it is repeated.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1), F.lit(""))
    hosted = pages.select("page_id", "url", F.lower(host).alias("host"), "html", F.xxhash64("html").alias("page"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, html in enumerate(batch.column(2).to_pylist()):
                found, article = page_tokens(html or ""), 0
                for token, (_, _, mark) in found.items():
                    if ARTICLE.search(slot_of(token)):
                        article ^= mark
                rows += [(at, token, *counts, article) for token, counts in found.items()]
            at, token, times, chars, mark, article = zip(*rows, strict=True) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), batch.column(1).take(pa.array(at, pa.int64())),
                 pa.array(token, pa.string()), pa.array(times, pa.int64()), pa.array(chars, pa.int64()),
                 pa.array([m >> 1 for m in mark], pa.int64()), pa.array([m >> 1 for m in article], pa.int64())],
                ["page", "host", "token", "times", "chars", "mark", "article"])

    counted = hosted.select("page", "host", "html").mapInArrow(
        tokens, "page long, host string, token string, times long, chars long, mark long, article long")
    vectors = saved(counted.withColumn("place", F.xxhash64("page", "times")).groupBy("host", "token").agg(
        F.expr("bit_xor(DISTINCT place)").alias("vector"), F.count_distinct("place").alias("pages"),
        F.sum("chars").alias("chars"), (F.min("mark") == F.max("mark")).alias("constant"),
        (F.min("article") != F.max("article")).alias("differs")), "tokens")

    @F.pandas_udf("array<string>")
    def slots_of(html: pd.Series) -> pd.Series:
        return pd.Series([sorted({slot_of(token) for token, _, _ in segments(h or "")}) for h in html], dtype=object)

    @F.pandas_udf("string")
    def text(html: pd.Series, dropped: pd.Series) -> pd.Series:
        return pd.Series([main_text(h or "", frozenset(s if s is not None else ()))
                          for h, s in zip(html, dropped, strict=True)], dtype=object)

    # Pages of equal html hold the same slots, so its hash serves as their key.
    present = hosted.select("host", "page", F.explode(slots_of("html")).alias("slot"))
    dropped = (present.join(constant_slots(vectors), ["host", "slot"]).groupBy("host", "page")
               .agg(F.collect_set("slot").alias("dropped")))
    return hosted.join(dropped, ["host", "page"], "left").select("page_id", "url", text("html", "dropped").alias("text"))
