"""The stages of the corpus pipeline on odd rows: nulls, shared ids, clashing columns, empty tables. All texts are made up."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, score double, row long, line_share double, kept string, "
    "carried int, place long, block string"
)
STORY = "In the old harbour town a quiet keeper lit the lamp each night and wrote down every ship that came past it. "


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def odd(spark):
    texts = [(1, STORY), (1, STORY), (None, STORY + "End."), (None, None), (2, ""), (3, "x" * 300_000), (3, STORY[::-1] * 2)]
    return spark.createDataFrame([(i, t, "en", len(t or ""), 0.5, 1, 0.1, "k", 2, 3, "b") for i, t in texts], SCHEMA)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_keeps_columns_and_rows_apart(spark, folder, odd, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    out = stage(spark, odd, folder)
    assert out.dtypes == odd.dtypes
    rows = out.collect()
    assert all((r.lang, r.score, r.row, r.line_share, r.kept, r.carried, r.place, r.block) == ("en", 0.5, 1, 0.1, "k", 2, 3, "b") for r in rows)
    if name == "near_duplicates":
        assert len(rows) == 5 and sum((r.text or "").startswith(STORY) for r in rows) == 1
    if name == "repeated_passages":
        assert len(rows) == 7 and sum(STORY in r.text for r in rows) == 2
        assert all(r.n_chars == len(r.text) for r in rows)
    if name in ("quality", "toxicity"):
        assert {(r.doc_id, r.text) for r in rows} <= {(r.doc_id, r.text) for r in odd.collect()}
    assert stage(spark, odd.limit(0), folder).count() == 0


def test_last_stage_packs_every_row(spark, folder, odd):
    stage = corpus_pipeline.STAGES[-1][1]
    assert sum(r.start == 0 for r in stage(spark, odd, folder).collect()) == 7
    assert stage(spark, odd.limit(0), folder).count() == 0
