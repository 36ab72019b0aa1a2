import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from cases import SCHEMA, corpus, prose
from support import scale_dir

from wardflow.llm import decontaminate, html_text, packing, quality_rules, token_counts, warc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def low(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture
def benchmark_rows():
    rows = corpus()
    return [(1, prose(1, 45)), (2, rows[5][1][40:200]), (3, "two words"), (4, None), (5, "--"), (6, prose(1, 12)),
            (6, prose(1, 12)), (None, prose(10, 30))]


@pytest.fixture
def shuffled_joins(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BROADCAST_WORDS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_large_benchmarks_shuffle_windows_without_their_documents(spark, benchmark_rows, shuffled_joins, capsys):
    docs, items = spark.createDataFrame(corpus(), SCHEMA), spark.createDataFrame(benchmark_rows, "item_id long, text string")
    decontaminate.benchmark_hits(docs, items).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert any("doc_id" in columns for columns in moved) and not any("words" in columns for columns in moved)
    test_contamination_matches_brute_force(spark, benchmark_rows)


def test_contamination_matches_brute_force(spark, benchmark_rows):
    grams = defaultdict(set)
    for item, text in benchmark_rows:
        words = WORD.findall(low(text))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n and item is not None else 0):
            grams[tuple(words[i:i + n])].add(item)
    rows = corpus()
    docs, items = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(benchmark_rows, "item_id long, text string")
    want, clean = [], Counter()
    for row in rows:
        words, hit, found = WORD.findall(low(row[1])), set(), set()
        for size in {len(g) for g in grams}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in grams:
                    hit |= set(range(i, i + size))
                    found |= grams[tuple(words[i:i + size])]
        want.append((row[0], len(words), len(hit), tuple(sorted(found))))
        # Only whole windows of ten words remove a document.
        clean[row[0]] += not any(tuple(words[i:i + 10]) in grams for i in range(len(words) - 9))
    got = decontaminate.contamination(docs, items).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == Counter(want)
    assert Counter(r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()) == +clean
    left = {r.doc_id: r.text for r in decontaminate.cut_contaminated_spans(docs, items).collect()}
    assert left[15] == " ".join(WORD.findall(f"{prose(30, 70)} {prose(31, 30)}"))
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == len(rows)


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    rows = [r for r in corpus() if r[0] is not None][:-2]
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), path).collect()
    want = set()
    for doc_id, text, *_ in rows:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want |= {(doc_id, i, 2048 * i, len(ids[2048 * i:][:2048]), zlib.crc32(ids[2048 * i:][:2048].tobytes()))
                 for i in range(-(-len(ids) // 2048))}
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_remembered_words_give_the_tokenizers_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode, words = Tokenizer.from_file(path).encode, packing._word_tokens(path)
    for text in [t or "" for _, t, *_ in corpus()] + [
            "ÀÉ, àé. Àé ß. µ, . .. ,. don't DON'T, 3.5", "one\x1ctwo \x1f", "no\xa0break\x85next", "e\u0301t\u00e9 İ Ǆ, \ufb01n.",
            "<|endoftext|> <|ENDOFTEXT|>, x<|endoftext|>y", "漢字 かな, \u0301a"]:
        ids = np.asarray(encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert words.text(text) == ids == words.text(text), text[:50]


@pytest.mark.parametrize("capacity", [packing.Capacity(100, 100, 10_000), packing.Capacity(100, 3, 10_000),
                                      packing.Capacity(100, 100, 10_000 - 1500)])
def test_plan_respects_every_capacity(capacity):
    rng = np.random.default_rng(5)
    lengths, times = np.unique(rng.integers(1, 90, 5000), return_counts=True)
    counts = dict(zip(lengths.tolist(), times.tolist(), strict=True))
    bins, placed = defaultdict(list), Counter()
    for length, first, ranks, sequence, each, _ in packing.plan_sequences(counts, capacity):
        assert placed[length] == first
        placed[length] += ranks
        for rank in range(ranks):
            bins[sequence + rank // each].append(length)
    assert placed == counts
    for held in bins.values():
        assert sum(held) <= capacity.tokens and len(held) <= capacity.documents
        assert sum(x * x for x in held) <= capacity.attention
    if capacity.documents == 100 and capacity.attention == 10_000:
        assert len(bins) <= 1.02 * sum(k * n for k, n in counts.items()) / 100 + 1


def test_text_counts_match_plain_reading():
    for _, text, *_ in corpus():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows, covered, seen, lines = Counter(zip(words, words[1:], words[2:], strict=False)), set(), set(), 0
        for i in range(len(words) - 2):
            if windows[tuple(words[i:i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                lines += line in seen
                seen.add(line)
        assert quality_rules.text_counts(text)[:5] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered))


def test_decision_list_recovers_held_out_labels():
    rng = np.random.default_rng(2)
    features = {k: rng.random(6000) for k in ("a", "b", "c")}
    bad = (features["a"] > 0.8) | ((features["b"] < 0.3) & (features["c"] > 0.6))
    noisy = bad ^ (rng.random(6000) < 0.02)
    rules = quality_rules.learn_decision_list({k: v[:4000] for k, v in features.items()}, noisy[:4000])
    hit = np.zeros(6000, bool)
    for rule in rules:
        hit |= np.logical_and.reduce([c.holds(features[c.feature]) for c in rule])
    assert (hit[4000:] == bad[4000:]).mean() > 0.97
    assert quality_rules.learn_decision_list(features, np.zeros(6000)) == []
    assert quality_rules.learn_decision_list({k: v[:0] for k, v in features.items()}, np.zeros(0)) == []


def test_learned_rules_on_the_labelled_documents(spark):
    docs, labels = (spark.read.parquet(f"{scale_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_rules.judge(docs, quality_rules.learn_from_labels(docs, labels.where("doc_id % 2 = 0")))
    held = judged.join(labels.where("doc_id % 2 = 1 AND quality IS NOT NULL"), "doc_id").where("NOT verdict.base_failed")
    right = [r.quality == int(r.kept) for r in held.select("quality", "verdict.kept").collect()]
    assert np.mean(right) > 0.95


def test_token_counts_match_the_tokenizer(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    source = SentencePieceProcessor(model_file=path)
    pieces = [(source.id_to_piece(i), source.get_score(i) if i > 258 else -1e9) for i in range(source.get_piece_size())]
    exact = Tokenizer(models.Unigram(pieces, 0, True))
    exact.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always", split=True)])
    rows = [*corpus(), (900, "漢字 \U0001F600\U0001F600x the-end <s> 3.14", *[None] * 6)]
    for r in token_counts.with_token_count(spark.createDataFrame(rows, SCHEMA), path).collect():
        assert r.n_tokens == len(exact.encode(r.text or "").ids), r.text


def test_archives_round_trip(spark, tmp_path):
    long = prose(5, 400)
    pages = [(1, "http://a.example/x y", long), (2, None, long), (3, "http://a.example/3", long + "é"), (4, "u", None),
             (5, "u", ""), (6, "u", "short"), (7, "u", "short"), (8, "u", "z" * 17_000_000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w", 3)
    got = {int(r.record_id): r for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        data = (html or "").encode()
        assert got[page].payload_bytes == len(data)
        assert (got[page].record_type, got[page].refers_to) == (("revisit", "2") if page == 1 else ("response", None))
        assert page == 1 or got[page].payload == data


def test_short_benchmark_items_remove_no_documents(spark):
    passage = prose(60, 10)
    docs = spark.createDataFrame([(1, f"the {prose(61, 30)}"), (2, f"{prose(62, 9)} {passage} end")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "the"), ("b", "end"), ("c", passage)], "item_id string, text string")
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()] == [1]


def test_records_of_ordinary_crawl_archives():
    def member(head, block):
        packer = zlib.compressobj(wbits=31)
        fields = "".join(f"{k}: {v}\r\n" for k, v in {**head, "Content-Length": len(block)}.items())
        return packer.compress(f"WARC/1.0\r\n{fields}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()

    http = {"Content-Type": "application/http; msgtype=response"}
    archive = member({"WARC-Type": "warcinfo", "Content-Type": "application/warc-fields"}, b"software: x\r\n")
    archive += member({"WARC-Type": "response", "WARC-Target-URI": "http://a", **http}, b"HTTP/1.1 200 OK\r\n\r\npage")
    archive += member({"WARC-Type": "revisit", **http}, b"HTTP/1.1 304 Not Modified\r\n\r\n")
    assert [(r["record_type"], r["target_uri"], r["payload_bytes"], r["payload"]) for r in warc.read_records(archive)] == [
        ("warcinfo", None, 13, b"software: x\r\n"), ("response", "http://a", 4, b"page"), ("revisit", None, None, None)]


def test_damaged_archives_are_refused():
    archive = warc.gzip_record("1", "u", b"payload") + warc.gzip_record("2", "u", b"other")
    assert [r["record_id"] for r in warc.read_records(archive)] == ["1", "2"]
    with pytest.raises(ValueError, match="cut short"):
        list(warc.read_records(archive[:-9]))
    swapped = zlib.decompress(warc.gzip_record("1", "u", b"payload"), 31).replace(b"payload\r\n", b"paylOad\r\n")
    packer = zlib.compressobj(wbits=31)
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(packer.compress(swapped) + packer.flush()))


def test_main_text_leaves_out_what_surrounds_it(spark):
    around = ("<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li>Home</li></ul></nav>"
              "<div class='cookie-notice'>We store</div>%s<aside>More</aside><div id=comments><p>First!</p></div>"
              "<footer>&copy; us</footer></body></html>")
    article = around % "<article><h1>Head &amp; tail</h1><p>One <b>two</b>\n three<br>four<p>Five<script>x()</script></article>"
    plain = around % "<div class='post-7'><p>Body %d</p></div>"
    pages = [(i, f"http://a.example/{i}", article) for i in range(3)]
    pages += [(10 + i, f"http://b.example/{i}", plain % i) for i in range(4)]
    pages += [(20, None, None), (21, "http://c.example/", ""), (22, "http://c.example/", "just text"), (23, "x", "<p>un<closed")]
    got = {r.page_id: r.text for r in html_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(3)] == ["Head & tail\nOne two three four\nFive"] * 3
    assert [got[10 + i] for i in range(4)] == [f"Body {i}" for i in range(4)]
    assert (got[20], got[21], got[22]) == ("", "", "just text")


def test_a_repeated_page_keeps_its_text(spark):
    page = "<html><body><div class='top-nav'>Home</div><div class='post'><p>Body %s</p></div></body></html>"
    pages = [(i, f"http://a.example/{i}", page % ("twin" if i < 2 else i)) for i in range(6)]
    pages += [pages[0], (9, "http://b.example/1", page % "alone"), (10, "http://b.example/2", page % "alone")]
    got = html_text.extract_main_text(spark.createDataFrame(
        [(*p, "other") for p in pages], "page_id long, url string, html string, page string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == sorted(
        (i, "Body " + html.split("Body ")[1].split("<")[0]) for i, _, html in pages)


@pytest.mark.parametrize(("part", "kept"), [
    ('<section class="comments">First!</section>', False), ('<div class="advert">Buy</div>', False),
    ('<div id="comments" class="comments-area">First!</div>', False), ('<div class="cookie-banner-wrap">OK</div>', False),
    ('<div class="related-work">Others</div>', True), ('<section id="notice-period">Leave</section>', True),
    ('<div class="header">Title</div>', True)])
def test_comments_and_adverts_inside_the_main_part(part, kept):
    for around in ("article", "main"):
        text = html_text.main_text(f"<body><{around}><p>Text</p>{part}</{around}></body>", frozenset())
        assert text.split("\n")[0] == "Text" and ("\n" in text) == kept


@pytest.mark.parametrize("page", [
    "<body class='right-sidebar'><article>%s</article></body>", "<html class=nav-open><body><main>%s</main></body></html>",
    "<body><article class='has-comments'>%s</article></body>", "<body><form id=f><article>%s</article></form></body>",
    "<body><article><section id='related-work'>%s</section></article></body>",
    "<body><main><section id='notice-period'>%s</section></main></body>"])
def test_names_around_and_inside_an_article_do_not_hide_it(page):
    slots = [html_text.slot_of(token) for token, text, _ in html_text.segments(page % "<p>Body</p>") if text == "Body"]
    assert slots and not html_text.outside(slots[0])


def test_markup_of_single_pages_is_not_gathered_by_host(spark):
    page = ("<body><article class='%s'><p>Body %d</p><div class=box><h2>Join</h2><p>Write to us</p></div></article>"
            "<div class=menu><p>Home</p></div></body>")
    slug = lambda i: "post-" + "abcdefghij"[i] * 3
    pages = [(i, f"http://a.example/{i}", page % (slug(i) if i > 6 else "post", i)) for i in range(10)]
    texts = html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in texts.collect()}
    assert [got[i] for i in range(7)] == [f"Body {i}" for i in range(7)]
    assert all(got[i].startswith(f"Body {i}") for i in range(7, 10))
    slots = html_text.constant_slots(spark.createDataFrame(
        [("a", f"html/div.{i}>p", i, 1, 5, True, False) for i in range(50)],
        "host string, token string, vector long, pages long, chars long, constant boolean, differs boolean"))
    assert slots.count() == 0
