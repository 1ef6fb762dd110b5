"""Ranked search for many queries over all documents, best-first on posting lists with range maxima."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.hashing import byte_class, word_hashes
from wardflow.llm.texts import byte_slices, read_documents, ship_package, stored, text_bytes

#: Bytes between terms: all of ASCII but digits and letters.
BETWEEN = byte_class(bytes(x for x in range(128) if not chr(x).isalnum()))
#: Most documents in a shard of the index; a place in one takes 12 bits, beside an impact below 2**20.
SHARD, _PLACE = 4096, 12
_SHARD_WORDS = 4 << 20
#: Queries that one task answers together, intervals that it splits at once, and documents it no longer splits.
QUERIES, _WIDE, _LEAF = 256, 64, 32

INDEX = (
    "shard long, term long, holding long, places binary, times binary, doc_ids array<long>, lengths array<long>"
)


def _shard_rows(shard: int, doc_ids: pa.Array, parts: list[tuple[np.ndarray, np.ndarray]], sizes: np.ndarray) -> pa.RecordBatch:
    """One row that names a shard's documents and their lengths, and one for each term's postings."""
    order = pc.sort_indices(doc_ids, null_placement="at_end").to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    term = np.concatenate([x for x, _ in parts])
    at = place[np.concatenate([x for _, x in parts])]
    by = np.lexsort((at, term))
    term, at = term[by], at[by]
    first = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (at[1:] != at[:-1])])[: len(term)])
    times = np.diff(np.append(first, len(term))).astype(np.uint32)
    term, at = term[first], at[first].astype(np.uint16)
    begin = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])[: len(term)])
    holding = np.diff(np.append(begin, len(term)))

    def lists(values: np.ndarray) -> pa.Array:
        offsets = (np.concatenate([[0], np.cumsum(holding)]) * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(holding), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])

    postings = pa.table(
        {
            "shard": np.full(len(begin), shard),
            "term": term[begin].view(np.int64),
            "holding": holding,
            "places": lists(at),
            "times": lists(times),
            "doc_ids": pa.nulls(len(begin), pa.list_(pa.int64())),
            "lengths": pa.nulls(len(begin), pa.list_(pa.int64())),
        }
    )
    ids = pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), doc_ids.take(pa.array(order)))
    lengths = pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), pa.array(sizes[order], pa.int64()))
    none = pa.nulls(1, pa.binary())
    head = [pa.array([shard]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), none, none, ids, lengths]
    whole = pa.concat_tables([pa.Table.from_arrays(head, schema=postings.schema), postings])
    return whole.combine_chunks().to_batches()[0]


def index_documents(docs: DataFrame) -> DataFrame:
    """An inverted index in shards of neighbouring documents, which moves no text between machines.

    Each shard has a row without a term, which lists its doc_ids in order and their numbers of terms, and a row
    for each term with the places of the documents that hold it and how often each does. A shard ends at 4,096 documents or
    4 million words, but holds whole texts. Terms are runs of ASCII letters, digits and other characters beyond ASCII, with
    A-Z lower-cased, known by 64-bit hashes. A null text has none. The index is written to the shared folder once, and
    every search reads it there.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, count = TaskContext.get().partitionId(), 0
        ids: list[pa.Array] = []
        parts, sizes, docs_in, words_in = [], [], 0, 0
        for batch in byte_slices(batches):
            for begin in range(0, batch.num_rows, SHARD):
                some = batch.slice(begin, SHARD)
                if docs_in and (docs_in + some.num_rows > SHARD or words_in > _SHARD_WORDS):
                    yield _shard_rows((task << 32) + count, pa.concat_arrays(ids), parts, np.concatenate(sizes))
                    ids, parts, sizes, docs_in, words_in, count = [], [], [], 0, 0, count + 1
                terms, first = word_hashes(*text_bytes(some.column("text")), BETWEEN)
                size = np.diff(first)
                parts.append((terms, np.repeat(np.arange(len(size)) + docs_in, size)))
                ids.append(some.column("doc_id"))
                sizes.append(size)
                docs_in, words_in = docs_in + len(size), words_in + len(terms)
        if docs_in:
            yield _shard_rows((task << 32) + count, pa.concat_arrays(ids), parts, np.concatenate(sizes))

    ship_package(docs.sparkSession)
    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX), "lexical-index")


class Postings:
    """The posting lists of a shard, end to end, with a sparse table that answers the greatest impact of any range."""

    def __init__(self, lists: list[tuple[np.ndarray, np.ndarray]], norm: np.ndarray) -> None:
        self.docs = len(norm)
        self.starts = np.cumsum([0, *(len(places) for places, _ in lists)])[:-1]
        places = np.concatenate([x.astype(np.int64) for x, _ in lists])
        times = np.concatenate([x.astype(np.int64) for _, x in lists])
        impact = (1_000_000_000 * times) // (1000 * times + 12 * norm[places])
        level = ((impact << _PLACE) + (SHARD - 1 - places)).astype(np.uint32)
        self.table = [level]
        longest = max(len(x) for x, _ in lists)
        for power in range(longest.bit_length() - 1):
            level = level.copy()
            np.maximum(level[: -(1 << power)], self.table[-1][1 << power :], out=level[: -(1 << power)])
            self.table.append(level)
        self.table = np.stack(self.table)
        held = np.zeros((len(lists), self.docs + 1), np.int16)
        held[np.repeat(np.arange(len(lists)), [len(x) for x, _ in lists]), places + 1] = 1
        #: How many documents before each place hold a term.
        self.before = np.cumsum(held, axis=1, dtype=np.int16)

    def bounds(self, terms: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most that a document of each interval can score, and the one where a single term counts most.

        The bound is the sum of each term's range maximum.
        """
        begin = self.before[terms[:, None], low].astype(np.int64)
        size = self.before[terms[:, None], high] - begin
        begin += self.starts[terms][:, None]
        level = np.frexp(np.maximum(size, 1))[1] - 1
        end = np.maximum(begin + size - (1 << level), 0)
        begin = np.minimum(begin, self.table.shape[1] - 1)
        top = np.where(size > 0, np.maximum(self.table[level, begin], self.table[level, end]), 0).astype(np.int64)
        worth = (top >> _PLACE) * weights[:, None]
        most = top[worth.argmax(axis=0), np.arange(len(low))]
        return worth.sum(axis=0), SHARD - 1 - (most & (SHARD - 1))

    def scores(self, terms: np.ndarray, weights: np.ndarray, places: np.ndarray) -> np.ndarray:
        """What single documents score."""
        rows = self.before[terms]
        at = rows[:, places]
        held = rows[:, places + 1] > at
        impact = self.table[0][(self.starts[terms][:, None] + at)[held]] >> _PLACE
        out = np.zeros(at.shape, np.int64)
        out[held] = impact
        return weights @ out

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The places and scores of the k documents that score most, above 0, ties to the first.

        The intervals with the highest bounds are split at their document of greatest impact, until no open
        interval can hold a document that belongs among the best. Short intervals fall into single documents at once.
        """
        low, high = np.zeros(1, np.int64), np.full(1, self.docs)
        bound, split = self.bounds(terms, weights, low, high)
        found, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        while len(low):
            first = np.argsort(-bound, kind="stable")
            now, later = first[:_WIDE], first[_WIDE:]
            short = now[high[now] - low[now] <= _LEAF]
            wide = now[high[now] - low[now] > _LEAF]
            size = high[short] - low[short]
            single = np.repeat(low[short] - np.cumsum(size) + size, size) + np.arange(size.sum())
            single = np.concatenate([single, split[wide]])
            if len(single):
                found = np.concatenate([found, single])
                scores = np.concatenate([scores, self.scores(terms, weights, single)])
                order = np.lexsort((found, -scores))[:k]
                found, scores = found[order], scores[order]
                if len(scores) == k:
                    least = max(least, int(scores[-1]))
            begin = np.concatenate([low[wide], split[wide] + 1])
            end = np.concatenate([split[wide], high[wide]])
            begin, end = begin[begin < end], end[begin < end]
            more = self.bounds(terms, weights, begin, end) if len(begin) else (begin, begin)
            low, high = np.concatenate([low[later], begin]), np.concatenate([high[later], end])
            bound, split = np.concatenate([bound[later], more[0]]), np.concatenate([split[later], more[1]])
            open_ = bound >= least
            low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
        return found[scores > 0], scores[scores > 0]


def query_terms(queries: DataFrame) -> DataFrame:
    """item_id, term and how often the item's text has it. Of several texts of one item the least counts."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            found, first = word_hashes(*text_bytes(batch.column("text")), BETWEEN)
            row = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(first)))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(row), pa.array(found.view(np.int64))], ["item_id", "term"])

    one = queries.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    return one.mapInArrow(terms, "item_id long, term long").groupBy("item_id", "term").agg(F.count("*").alias("times"))


def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's k documents with the highest scores above 0: item_id, rank, doc_id, score.

    A term of the query adds its weight, by how few documents hold it, times its impact, which grows with its occurrences in
    the document and falls with the document's length. Equal scores rank by doc_id, nulls last. Every row of the documents can
    be found, repeated ones too. A query without known terms, or a null one, finds nothing.

    Posting lists meet the queries that ask for their terms, at most about 256 together, in a task for each shard. What
    the shards find is merged by query, each shard sending k rows at most.
    """
    heads = index.where("doc_ids is not null")
    sizes = heads.select(F.explode("lengths").alias("size")).where("size > 0")
    documents, length = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    terms = stored(query_terms(queries), "lexical-search")
    parts = max(1, terms.select("item_id").distinct().count() // QUERIES)
    known = index.where("term is not null").join(terms.select("term").distinct(), "term", "left_semi")
    odds = F.lit(2.0 * documents + 2) / (2 * F.sum("holding") + 1)
    weights = known.groupBy("term").agg(F.floor(1000 * F.log(odds)).alias("weight"))
    asked = (
        terms.join(weights, "term")
        .groupBy(F.pmod(F.xxhash64("item_id"), F.lit(parts)).alias("part"), "term")
        .agg(F.collect_list(F.struct("item_id", (F.col("times") * F.col("weight")).alias("weight"))).alias("items"))
    )
    wanted = index.join(asked, "term").unionByName(
        heads.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))), allowMissingColumns=True
    )

    def find(table: pa.Table) -> pa.Table:
        named = pc.is_valid(table.column("doc_ids"))
        head = table.filter(named).select(["doc_ids", "lengths"]).to_pylist()[0]
        lists = table.filter(pc.invert(named))
        out = {"item_id": [], "doc_id": [], "score": []}
        if lists.num_rows:
            norm = 75 + (25 * np.array(head["lengths"], np.int64) * documents) // length
            pairs = zip(lists.column("places").to_pylist(), lists.column("times").to_pylist(), strict=True)
            postings = Postings([(np.frombuffer(a, np.uint16), np.frombuffer(b, np.uint32)) for a, b in pairs], norm)
            by_item: dict[int | None, list[tuple[int, int]]] = {}
            for number, items in enumerate(lists.column("items").to_pylist()):
                for item in items:
                    by_item.setdefault(item["item_id"], []).append((number, item["weight"]))
            for item_id, terms_ in by_item.items():
                places, scores = postings.best(*np.array(terms_, np.int64).T, k)
                out["item_id"] += [item_id] * len(places)
                out["doc_id"] += [head["doc_ids"][x] for x in places.tolist()]
                out["score"] += scores.tolist()
        return pa.table(out, schema=pa.schema([(x, pa.int64()) for x in out]))

    found = wanted.groupBy("shard", "part").applyInArrow(find, "item_id long, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def run_lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    index = index_documents(read_documents(spark, tables_dir))
    return search(index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
