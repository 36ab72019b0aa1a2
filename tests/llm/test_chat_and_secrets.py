"""All chat turns and credentials here are made up for the tests."""

from itertools import product

import pytest
from cases import SCHEMA, corpus, prose

from wardflow.llm import chat, secrets


def least_cost(roles):
    """Cheapest repair by trying every choice for every turn."""
    best = {"start": 0}
    for role in roles:
        after = {}
        for state, to in product(best, chat.STATES[1:]):
            if (state, to) in chat.STEPS[chat._known(role)]:
                cost = best[state] + chat.STEPS[chat._known(role)][state, to][0]
                after[to] = min(cost, after.get(to, cost))
        best = after
    return min(cost + chat.INSERT * len(chat.PATHS[state, "assistant"]) for state, cost in best.items())


ROLES = [["user", "assistant"], ["assistant"], ["user", "user", "assistant"], ["system", "assistant", "user"],
         ["bot", None, "User"], ["user", "assistant", "system", "user", "assistant"], ["assistant"] * 5]


@pytest.mark.parametrize("block", [chat.BLOCK, 2])
def test_repaired_chats_are_legal_and_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(chat, "BLOCK", block)
    rows = [(c, t, role, f"text {t}") for c, roles in enumerate(ROLES) for t, role in enumerate(roles)]
    rows += [(None, 0, "user", "no name"), (50, None, "user", None), (50, 1, "user", "<|im_end|>")]
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = got.orderBy("conv_id", "block", "position").collect()
    assert len(got) == len(rows)
    for c, roles in enumerate(ROLES):
        mine = [r for r in got if r.conv_id == c]
        text = "".join(r.rendered for r in mine)
        shown = [part.partition("\n")[0] for part in text.split(chat.OPEN)[1:]]
        assert text.count(chat.CLOSE) == len(shown) and text.endswith(chat.CLOSE)
        assert all(to in chat.LEGAL[at] for at, to in zip(["start", *shown], shown, strict=False)), shown
        assert shown[-1] == "assistant"
        assert all(f"text {t}" in text for t in range(len(roles)))
        kept = sum(r.action != "merge" for r in mine)
        cost = chat.INSERT * (len(shown) - kept) if len(shown) >= kept else 0
        cost += sum(chat.MERGE for r in mine if r.action == "merge")
        cost += sum(chat.RELABEL for r, role in zip(mine, roles, strict=True) if r.role != chat._known(role))
        assert cost == least_cost(roles)


@pytest.mark.parametrize("turn", [lambda i: i % 8, lambda i: None], ids=["repeated numbers", "no numbers"])
def test_one_large_conversation_is_cut_into_even_blocks(spark, monkeypatch, turn):
    monkeypatch.setattr(chat, "BLOCK", 16)
    rows = [(c, turn(i), "user", "same" if i % 2 else f"text {i}") for c in (7, None) for i in range(200)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    got = chat.format_conversations(turns).collect()
    assert max(r.position for r in got) == 15
    assert sorted((r.conv_id or 0, 16 * r.block + r.position) for r in got) == [(c, i) for c in (0, 7) for i in range(200)]
    for c in (7, None):
        mine = sorted((r for r in got if r.conv_id == c), key=lambda r: (r.block, r.position))
        assert [r.turn for r in mine] == sorted(turn(i) or 0 for i in range(200)) or mine[0].turn is None
        shown = [part.partition("\n")[0] for part in "".join(r.rendered for r in mine).split(chat.OPEN)[1:]]
        assert shown == ["user", "assistant"] * (len(shown) // 2)


def test_secrets_are_found_and_removed(spark):
    hexes = ["%040x" % (0xABCDEF123456789 * (i + 3) ** 9 % 16**40) for i in range(40)]
    rows = list(corpus())
    rows += [(100 + i, f'{prose(i, 20)} token = "{h}" {prose(i + 1, 20)}', "xx", "src", 9, "w", 1, 1)
             for i, h in enumerate(hexes)]
    rows += [(200 + i, f"{prose(i, 20)} {'abcdefghij' * 2}{'hijab' * (i % 3)} {prose(i, 9)}", "xx", "src", 9, "w", 1, 1)
             for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r.doc_id, r.value): r.is_secret for r in secrets.scan_secrets(docs).collect()}
    assert all(found[100 + i, h] for i, h in enumerate(hexes))
    assert not any(secret for (doc_id, _), secret in found.items() if doc_id is None or doc_id < 100 or doc_id >= 200)
    clean = secrets.redact_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    texts = {r.doc_id: r for r in clean.collect()}
    assert not any(h in texts[100 + i].text for i, h in enumerate(hexes))
    assert texts[100].n_chars == len(texts[100].text) and texts[200].text == rows[-40][1]


def test_secret_scan_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "password=0a1b2c3d4e5f60718 x"), (2, None), (3, "")], "doc_id long, text string")
    docs = docs.selectExpr("*", "'p' AS source")
    assert [(r.doc_id, r.is_secret) for r in secrets.scan_secrets(docs).collect()] == [(1, True)]
    assert secrets.redact_secrets(docs.limit(0)).count() == 0


def test_short_passwords_are_found_and_removed(spark):
    texts = {"password=Tr0ub4dor&3 and more": "Tr0ub4dor&3", 'pwd : "x9!" then x9! again': "x9!",
             "see db://me:pa55@host/base now": "pa55", '{"password":"q7$k","user":"me"}': "q7$k",
             r"secret=a\Eb1 end": r"a\Eb1"}
    docs = spark.createDataFrame([(i, text, "p") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    found = {(r.doc_id, r.value, r.is_secret) for r in secrets.scan_secrets(docs).collect()}
    assert found == {(i, value, True) for i, value in enumerate(texts.values())}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean == {i: text.replace(value, "[secret removed]", 1) for i, (text, value) in enumerate(texts.items())}


def test_short_numbers_after_a_credential_word_are_no_secrets(spark):
    # Made-up credentials: passwords that only this test uses.
    rows = [(i, f"password=Zx{i}kq7Lm{i * 37} and more", "src") for i in range(40)]
    rows += [(100 + i, f"Our secret: {i} eggs in the cake", "src") for i in range(40)]
    got = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in got if r.is_secret} == set(range(40))
