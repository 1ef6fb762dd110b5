"""Toxicity scores learned from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wardflow.llm.hashing import byte_class, word_hashes
from wardflow.llm.samples import held_out, sample_texts
from wardflow.llm.texts import byte_slices, neutral_names, read_documents, ship_package, stored, text_bytes

#: Everything but letters: ASCII bytes that are none. Bytes of longer characters count as letters.
NOT_LETTERS = byte_class(x for x in range(128) if not chr(x).isalpha())

#: Word beginnings, in bytes, that count as features beside whole words, for words that take many endings.
BEGINNINGS = (5, 6, 7, 8, 9, 10)


@dataclass
class WordModel:
    """A linear classifier over the words and word beginnings that a text contains."""

    words: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of each text; every word counts once, so a text's length alone changes nothing."""
        texts = len(starts) - 1
        row, word = _known_words(*word_hashes(data, starts, NOT_LETTERS, BEGINNINGS), self.words)
        return _sigmoid(np.bincount(row, self.weights[word], texts) + self.bias)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def _known_words(hashes: np.ndarray, first: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a text's number and a known word's number."""
    if not len(words) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.uint64(0xFFFF)
    likely = np.zeros(1 << 16, bool)
    likely[words & low] = True
    at = np.flatnonzero(likely[hashes & low])
    number = np.minimum(np.searchsorted(words, hashes[at]), len(words) - 1)
    same = words[number] == hashes[at]
    row = np.searchsorted(first, at[same], "right") - 1
    pairs = np.unique(row * len(words) + number[same])
    return pairs // len(words), pairs % len(words)


def telling_words(counts: DataFrame, positive: int, unlabelled: int, most: int = 1000) -> np.ndarray:
    """The words that positive texts hold most in excess of unlabelled ones, as sorted hashes.

    ``counts`` has positive, word and texts, the number of texts of a kind that hold the word; further rows of a word add up.
    """
    held = [F.coalesce(F.sum(F.when(F.col("positive") == kind, F.col("texts"))), F.lit(0)) for kind in (True, False)]
    usual = (F.col("elsewhere") + 1) / (unlabelled + 1)
    excess = (F.col("held") / positive - usual) / F.sqrt(usual / positive)
    best = (
        counts.where("word != 0")
        .groupBy("word")
        .agg(held[0].alias("held"), held[1].alias("elsewhere"))
        .where("held >= 3")
        .select("word", excess.alias("excess"))
        .where("excess > 4")
        .orderBy(F.desc("excess"), "word")
        .limit(most)
    )
    return np.sort(np.array([x.word for x in best.collect()], np.int64).view(np.uint64))


def fit_positive_unlabelled(
    words: np.ndarray, positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400
) -> WordModel:
    """Fit a logistic classifier by the non-negative positive-unlabelled risk.

    Each example is an array of places in ``words`` and ``prior`` the share of positives in unlabelled text.
    The risk of negatives is estimated as that of all unlabelled text less the positives' part of it. Where
    that estimate falls below zero the model has begun to memorise unlabelled text, and the step goes
    the other way. Without positive examples every score is the prior.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    rest = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return WordModel(np.zeros(0, np.uint64), np.zeros(0), rest)
    (p_row, p_word), (u_row, u_word) = (
        (np.repeat(np.arange(len(x)), [len(one) for one in x]), np.concatenate(x)) for x in (positive, unlabelled)
    )
    weights, bias = np.zeros(len(words)), rest
    moment, scale = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        p = _sigmoid(np.bincount(p_row, weights[p_word], len(positive)) + bias)
        u = _sigmoid(np.bincount(u_row, weights[u_word], len(unlabelled)) + bias)
        negative_risk = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
        on_p, on_u = -prior * p / len(positive), u / len(unlabelled)
        if negative_risk < 0:
            on_p, on_u = -on_p, -on_u
        else:
            on_p = on_p - prior * (1 - p) / len(positive)
        slope = np.bincount(p_word, on_p[p_row], len(words)) + np.bincount(u_word, on_u[u_row], len(words))
        slope = np.append(slope + 3e-4 * weights, on_p.sum() + on_u.sum())
        moment = 0.9 * moment + 0.1 * slope
        scale = 0.999 * scale + 0.001 * slope**2
        move = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return WordModel(words, weights, float(bias))


def train_toxicity(docs: DataFrame, toxic: DataFrame, prior: float, bound: int = 8000) -> WordModel:
    """Learn from at most ``bound`` texts confirmed as toxic and as many others taken without labels.

    ``docs`` are the documents that may be learned from and ``toxic`` the doc_ids confirmed as toxic. Spark counts the words;
    the driver receives the telling ones, and for each example which of them it holds.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, limit=1 << 20):
            hashes, first = word_hashes(*text_bytes(batch.column("text")), NOT_LETTERS, BEGINNINGS)
            kinds = batch.column("positive").to_numpy(zero_copy_only=False)
            each = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            for kind in np.unique(kinds):
                word, texts = np.unique(np.concatenate([x for x, y in zip(each, kinds, strict=True) if y == kind]), return_counts=True)
                columns = [pa.array(np.full(len(word), kind)), pa.array(word.view(np.int64)), pa.array(texts)]
                yield pa.RecordBatch.from_arrays(columns, ["positive", "word", "texts"])

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, limit=1 << 20):
            row, word = _known_words(*word_hashes(*text_bytes(batch.column("text")), NOT_LETTERS, BEGINNINGS), words)
            edges = np.searchsorted(row, np.arange(batch.num_rows + 1))
            found = [word[a:b].astype(np.uint16).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("positive"), pa.array(found, pa.binary())], ["positive", "words"])

    confirmed = toxic.select("doc_id", F.lit(True).alias("positive"))
    others = docs.select("doc_id", F.lit(False).alias("positive"))
    texts = sample_texts(docs, confirmed, bound).unionByName(sample_texts(docs, others, bound)).select("text", "positive")
    texts = stored(texts, "toxicity-examples")
    sizes = {x.positive: x["count"] for x in texts.groupBy("positive").count().collect()}
    words = np.zeros(0, np.uint64)
    if len(sizes) == 2:
        words = telling_words(texts.mapInArrow(count, "positive boolean, word long, texts long"), sizes[True], sizes[False])
    found = texts.mapInArrow(known, "positive boolean, words binary").collect()
    examples = {kind: sorted(bytes(x.words) for x in found if x.positive == kind) for kind in (True, False)}
    both = ([np.frombuffer(x, np.uint16).astype(np.int64) for x in examples[kind]] for kind in (True, False))
    return fit_positive_unlabelled(words, *both, prior)


def score_toxicity(docs: DataFrame, model: WordModel, column: str = "score") -> DataFrame:
    """Add the probability that a whole text is toxic to every row.

    A null or empty text scores as one without known words. All other columns pass through; one that
    already has the name given by ``column`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(column)
    schema = StructType([*docs.schema.fields, StructField(column, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, limit=1 << 20):
            found = shared.value.scores(*text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, column])

    return docs.mapInArrow(score, schema)


def toxicity_model(spark: SparkSession, tables_dir: str) -> WordModel:
    """The classifier learned from the labelled documents outside the held-out fold."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out() & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    docs = read_documents(spark, tables_dir).where(~held_out())
    return train_toxicity(docs, labels.where("toxic = 1"), prior)


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the classifier does not call toxic, whatever their doc_ids and other columns."""
    plain, named = neutral_names(docs)
    return score_toxicity(plain, toxicity_model(spark, tables_dir)).where("score < 0.5").select(named)
