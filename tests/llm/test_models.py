"""Classifiers on held-out rows, vector searches against brute force, and licence notices."""

from __future__ import annotations

import numpy as np

from wardflow.llm import licenses, quality, toxicity
from wardflow.llm.neighbours import nearest_neighbours
from wardflow.llm.top_products import largest_products


def _accuracy(spark, folder, scores, label) -> float:
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = [(r.predicted, labels[r.doc_id]) for r in scores.collect() if r.held_out and r.doc_id in labels]
    return float(np.mean([a == b for a, b in found]))


def test_classifiers_predict_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    assert _accuracy(spark, folder, quality.run_quality_scores(spark, folder), "quality") > 0.97
    assert _accuracy(spark, folder, toxicity.run_toxicity_scores(spark, folder), "toxic") > 0.95


def test_searches_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = draw.integers(-50, 50, (300, 8))
    rows[100:180] = rows[100]
    table = spark.createDataFrame([(i, x.astype(float).tolist()) for i, x in enumerate(rows)], "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 20 = 0")
    exact = largest_products(table, asked, 5, vectors_per_block=64, queries_per_block=4).collect()
    near = nearest_neighbours(table, asked, 5, visited=10_000).collect()
    for found, measure in ((exact, lambda q: -(rows @ q)), (near, lambda q: np.sqrt(((rows - q) ** 2).sum(axis=1)))):
        for i in range(0, 300, 20):
            score = measure(rows[i]).astype(float)
            best = [int(x) for x in np.lexsort((np.arange(300), score)) if x != i][:5]
            assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == i] == best


def test_neighbours_with_default_settings_reach_most_of_brute_force(spark):
    """Vectors around made-up centres, some of another length, with a repeated row and an empty table."""
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(60, 32))[draw.integers(0, 60, 6000)] + 0.6 * draw.normal(size=(6000, 32))
    data = [(i, x.tolist()) for i, x in enumerate(rows)] + [(7000 + i, [float(i), 1.0]) for i in range(4)] + [(1, rows[1].tolist())] * 30
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 100 = 0 or vec_id = 1")
    found: dict[int, list[int]] = {}
    for r in nearest_neighbours(table, asked, 10).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found.pop(7000) == [7001, 7002, 7003]
    hits = 0
    for i, near in found.items():
        best = np.argsort(((rows - rows[i]) ** 2).sum(axis=1), kind="stable")[1:11]
        assert len(set(near)) == 10
        hits += len(set(near) & set(best.tolist()))
    assert hits >= 0.9 * 10 * len(found) and len(found) == 61
    assert nearest_neighbours(table.limit(0), asked.limit(0), 10).count() == 0


def test_notices_are_found_within_longer_texts(spark):
    texts = [
        "some words before it. Released under the MIT License. and after", None, "", "released under a license",
        "Copyright us\nThis work is licensed under the GNU General Public License, version 3.", "under the MIT License",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    notices = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    found = {(r.doc_id, r.license) for r in licenses.scan_notices(docs, notices).collect()}
    assert found == {(0, "MIT"), (4, "GPL")}


def test_short_notices_and_whole_licence_texts_are_found(spark):
    templates = licenses.license_templates()
    short = {
        0: ("Made up for this test. All rights reserved.", "All-Rights-Reserved"),
        1: ("All rights reserved", "All-Rights-Reserved"),
        2: ("Licensed under CC BY 4.0", "CC-BY"),
        3: ("Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA"),
        4: ("under the terms of the GNU Affero General Public License", "AGPL"),
    }
    whole = {10 + i: (f"three words before {text}", license) for i, (license, text) in enumerate(templates[len(licenses.NOTICES) :])}
    cases = short | whole
    docs = spark.createDataFrame([(i, text) for i, (text, _) in cases.items()] + [(5, "all rights"), (6, None)], "doc_id long, text string")
    found = licenses.scan_notices(docs, spark.createDataFrame(templates, "license string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((i, license) for i, (_, license) in cases.items())
    assert {r.first_word for r in found if r.doc_id >= 10} == {3}
