"""Ranked search against scores computed one by one, over made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from wardflow.llm import lexical_search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    lower = "".join(x.lower() if "A" <= x <= "Z" else x for x in text or "")
    return TERM.findall(lower)


def _ranking(docs, queries, k):
    counted = [(i, Counter(_terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    total = sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in queries:
        found = []
        for doc, c in counted:
            m = 75 + (25 * sum(c.values()) * len(counted)) // total
            weight = {t: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[t] + 1))) for t in c}
            score = sum(weight[t] * ((1_000_000_000 * c[t]) // (1000 * c[t] + 12 * m)) for t in _terms(text) if c[t])
            if score > 0:
                found.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    words = [f"w{int(1.09 ** rnd.uniform(0, 60))}" for _ in range(400)] + ["Été", "日本", "x-ray", "A_b", "7up", "ÉTÉ"]
    docs = [(i * 7 - 900, " ".join(rnd.choices(words, k=rnd.choice([0, 1, 5, 40, 300])))) for i in range(700)]
    docs += [(9001, docs[5][1]), (9000, docs[5][1]), (9002, None), (None, "w1 w2 日本"), (9003, "?!"), (9004, "w3 " * 30_000)]
    queries = [(i, " ".join(rnd.choices(words, k=12))) for i in range(12)]
    return docs, [*queries, (50, "w1 W1 w1"), (51, "unheard"), (52, None), (None, "日本")]


@pytest.mark.parametrize("parts", [1, 5])
def test_search_equals_scores_one_by_one(spark, texts, parts, monkeypatch):
    docs, queries = texts
    monkeypatch.setattr(S, "QUERIES", 4 if parts > 1 else 256)
    table = spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, score int").repartition(parts)
    asked = spark.createDataFrame(queries + queries[:2], "item_id long, text string")
    found = S.search(S.index_documents(table), asked, k=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == _ranking(docs, queries, 20)


def test_empty_tables_find_nothing(spark, texts):
    docs = spark.createDataFrame(texts[0], "doc_id long, text string")
    asked = spark.createDataFrame(texts[1], "item_id long, text string")
    assert S.search(S.index_documents(docs.limit(0)), asked).count() == 0
    assert S.search(S.index_documents(docs), asked.limit(0)).count() == 0
