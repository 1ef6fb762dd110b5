"""Text quality scores from a sparse ensemble of readable rules over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wardflow.llm.hashing import SPACES, byte_class, per_text, word_hashes
from wardflow.llm.samples import held_out, sample_texts
from wardflow.llm.texts import byte_slices, neutral_names, read_documents, ship_package, text_bytes

CAPITALS = byte_class(range(65, 91))
DIGITS = byte_class(range(48, 58))
STOPS = byte_class(b".,;:?'\"-()")
SYMBOLS = byte_class(x for x in range(33, 127) if not chr(x).isalnum()) & ~STOPS
STATISTICS = (
    "log_words", "word_bytes", "capital_share", "digit_share", "symbol_share", "stop_share", "line_share",
    "distinct_words", "echoed_words", "top_word_share", "lone_symbols",
)


def statistics(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; every statistic of an empty text is 0."""
    sizes = np.maximum(np.diff(starts), 1)
    hashes, first = word_hashes(data, starts, SPACES)
    words = np.diff(first)
    some = np.maximum(words, 1)
    echoed = np.zeros(len(hashes), bool)
    echoed[1:] = hashes[1:] == hashes[:-1]
    echoed[first[:-1][first[:-1] < len(hashes)]] = False
    distinct, top = np.zeros(len(words)), np.zeros(len(words))
    for text in np.flatnonzero(words):
        found = np.sort(hashes[first[text] : first[text + 1]])
        runs = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1], [True]]))
        distinct[text], top[text] = len(runs) - 1, np.diff(runs).max()
    space = SPACES[data]
    alone = SYMBOLS[data]
    alone[1:] &= space[:-1]
    alone[:-1] &= space[1:]
    return np.column_stack(
        [
            np.log1p(words),
            per_text(~space, starts) / some,
            *(per_text(kind[data], starts) / sizes for kind in (CAPITALS, DIGITS, SYMBOLS, STOPS)),
            per_text(data == 10, starts) / some,
            distinct / some,
            per_text(echoed, first) / some,
            top / some,
            per_text(alone, starts) / some,
        ]
    )


@dataclass(frozen=True)
class Rule:
    """A weighted conjunction: every (statistic, above, bound) must hold, ``above`` meaning greater than the bound."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        tests = [F.col(name) > bound if above else F.col(name) <= bound for name, above, bound in self.conditions]
        return reduce(Column.__and__, tests)

    def holds(self, rows: np.ndarray) -> np.ndarray:
        at = {name: rows[:, i] for i, name in enumerate(STATISTICS)}
        return np.all([(at[name] > bound) == above for name, above, bound in self.conditions], axis=0)


def tree_rules(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, seed: int = 7) -> list[Rule]:
    """The distinct paths of small decision trees, each grown on a random half of the rows and statistics."""
    random, rules = np.random.default_rng(seed), {}
    cuts = [np.unique(np.quantile(x, np.linspace(0.01, 0.99, 40))) for x in rows.T]

    def grow(inside: np.ndarray, path: tuple, usable: np.ndarray) -> None:
        if len(path) == depth or len(inside) < 20 or np.ptp(labels[inside]) == 0:
            return
        best = (1e-9, -1, 0.0)
        base = len(inside) * np.var(labels[inside])
        for i in usable:
            bins = np.searchsorted(cuts[i], rows[inside, i])  # bin b holds values up to cuts[b]
            count = np.cumsum(np.bincount(bins, minlength=len(cuts[i]) + 1))[:-1]
            good = np.cumsum(np.bincount(bins, labels[inside], len(cuts[i]) + 1))[:-1]
            other, rest = len(inside) - count, labels[inside].sum() - good
            valid = (count >= 5) & (other >= 5)
            left = good * (1 - good / np.maximum(count, 1)) + rest * (1 - rest / np.maximum(other, 1))
            gain = np.where(valid, base - left, 0)
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), i, cuts[i][gain.argmax()])
        if best[1] < 0:
            return
        for above in (False, True):
            longer = (*path, (STATISTICS[best[1]], above, float(best[2])))
            rules[frozenset(longer)] = Rule(longer)
            grow(inside[(rows[inside, best[1]] > best[2]) == above], longer, usable)

    for _ in range(trees):
        chosen = random.permutation(len(rows))[: max(1, len(rows) // 2)]
        grow(chosen, (), random.permutation(len(STATISTICS))[: len(STATISTICS) // 2 + 1])
    return list(rules.values())


def lasso_weights(rules: list[Rule], rows: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 500) -> tuple[list[Rule], float]:
    """Logistic weights with an absolute penalty, which leaves most rules at zero; those are dropped."""
    held = np.column_stack([x.holds(rows) for x in rules]).astype(np.float64)
    share = labels.mean()
    bias = float(np.log(share / (1 - share)))
    weights, ahead, pace = np.zeros(len(rules)), np.zeros(len(rules)), 1.0
    vector = np.ones(len(rules))
    for _ in range(20):
        vector = held.T @ (held @ vector)
        vector /= np.linalg.norm(vector) + 1e-12
    step = 4 * len(rows) / (np.linalg.norm(held @ vector) ** 2 + len(rows))
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(-(held @ ahead + bias))) - labels
        moved = ahead - step * held.T @ wrong / len(rows)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        bias -= wrong.mean()
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, weights, pace = new + (pace - 1) / next_pace * (new - weights), new, next_pace
    return [Rule(x.conditions, float(w)) for x, w in zip(rules, weights, strict=True) if w], bias


@dataclass(frozen=True)
class QualityModel:
    rules: list[Rule]
    bias: float

    def column(self) -> Column:
        """The score as an expression over the statistics' columns."""
        parts = [F.when(x.column(), F.lit(x.weight)).otherwise(0.0) for x in self.rules]
        return 1 / (1 + F.exp(-reduce(Column.__add__, parts, F.lit(self.bias))))


def fit_quality(rows: np.ndarray, labels: np.ndarray, penalty: float = 5e-4) -> QualityModel:
    """Fit the rule ensemble; with a single class among the labels there are no rules, only its smoothed share."""
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel([], float(np.log(share / (1 - share))))
    return QualityModel(*lasso_weights(tree_rules(rows, labels), rows, labels, penalty))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics of each whole text as columns; a null text counts as empty."""
    ship_package(docs.sparkSession)
    docs = docs.drop(*STATISTICS)
    schema = StructType([*docs.schema.fields, *(StructField(x, DoubleType()) for x in STATISTICS)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, limit=1 << 20):
            found = statistics(*text_bytes(batch.column("text")))
            columns = [pa.array(np.ascontiguousarray(x)) for x in found.T]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *STATISTICS])

    return docs.mapInArrow(measure, schema)


def train_quality(docs: DataFrame, labels: DataFrame, bound: int = 20_000) -> QualityModel:
    """Learn from the texts of at most ``bound`` labelled rows (doc_id, quality 0 or 1)."""
    found = with_statistics(sample_texts(docs, labels.select("doc_id", "quality"), bound))
    rows = np.array(sorted(tuple(x) for x in found.select(*STATISTICS, "quality").collect()), float)
    rows = rows.reshape(-1, len(STATISTICS) + 1)
    return fit_quality(rows[:, :-1], rows[:, -1])


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality, computed by Spark from the compiled rules.

    All other columns pass through, but for one of the new column's or a statistic's name.
    """
    kept = [x for x in docs.columns if x != column and x not in STATISTICS]
    return with_statistics(docs.select(kept)).select(*kept, model.column().alias(column))


def quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """The rules learned from the labelled documents outside the held-out fold."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out() & F.col("quality").isNotNull())
    return train_quality(read_documents(spark, tables_dir), labels)


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the rules do not reject for their quality, whatever their doc_ids and other columns."""
    plain, named = neutral_names(docs)
    return score_quality(plain, quality_model(spark, tables_dir)).where("score >= 0.3").select(named)
