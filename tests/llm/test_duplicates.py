"""Near duplicates and repeated passages against brute force. All texts are made up."""

from __future__ import annotations

import random

import pytest

from wardflow.llm import near_duplicates as near
from wardflow.llm.repeated_text import remove_repeats


def _texts() -> list[str | None]:
    draw = random.Random(5)
    base = [f"w{draw.randrange(400)}" for _ in range(120)]
    out: list[str | None] = [None, "", " \n", "one two", "ONE two", "é" * 60, "é" * 60, "a" * 200]
    for edits in [0, 0, 1, 2, 3, 4, 5, 6, 7, 8] * 3:
        words = list(base)
        for _ in range(edits):
            words[draw.randrange(120)] = f"x{draw.randrange(10**6)}"
        out.append(" ".join(words))
    return out + [" ".join(f"y{draw.randrange(50)}" for _ in range(80)) for _ in range(5)]


@pytest.mark.parametrize("small_band", [16, 0])
def test_groups_equal_brute_force(spark, monkeypatch, small_band):
    monkeypatch.setattr(near, "SMALL_BAND", small_band)
    texts = _texts()
    sets, parent = [], list(range(len(texts)))
    for text in texts:
        words = (text or "").lower().split()
        runs = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        sets.append(runs or ({tuple(words)} if words else set()))
    for _ in texts:
        for i, one in enumerate(sets):
            for j in range(i):
                if 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) > 0:
                    parent[i] = parent[j] = min(parent[i], parent[j])
    docs = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(texts)], "doc_id long, text string, component string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(docs).collect()}
    assert found == {i: (len(x), parent[i], parent[i] == i) for i, x in enumerate(sets)}


def test_removed_bytes_equal_brute_force(spark):
    texts = [(x or "").encode() for x in _texts()]
    docs = spark.createDataFrame([(i, x.decode()) for i, x in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, docs_per_block=7).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        passages = [text[at : at + 50] for at in range(len(text) - 49)]
        gone = {at + n for at, x in enumerate(passages) if x in seen for n in range(50)}
        seen.update(passages)
        assert found[i] == bytes(x for at, x in enumerate(text) if at not in gone), i
    for r in remove_repeats(docs, whole_characters=True).collect():
        bytes(r.kept).decode()


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near.near_duplicates(none).count() == 0
    assert remove_repeats(none).count() == 0


def test_any_doc_ids_give_the_first_holder(spark):
    passage = "Eighty bytes of text that two documents share, made up for this test, no less, ok?"
    for ids in ((2**58, 2**58 + 1), (-(2**62), -5), (1, None), (-1, 2**63 - 2)):
        docs = spark.createDataFrame([(x, passage) for x in ids], "doc_id long, text string")
        assert {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()} == {ids[0]: 0, ids[1]: len(passage)}
        docs = spark.createDataFrame([(x, f"{x} {passage}") for x in ids], "doc_id long, text string")
        assert {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()} == {ids[0]: 0, ids[1]: len(passage) + 1}
    same = spark.createDataFrame([(7, passage)] * 3, "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(same).collect()] == [0, 0, 0]
