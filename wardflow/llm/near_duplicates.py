"""Groups of nearly equal documents by fast similarity sketches, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.llm.hashing import SPACES, mix, word_hashes
from wardflow.llm.texts import byte_slices, read_documents, ship_package, stored, text_bytes

#: Coordinates of a sketch, in bands of ROWS. Texts at similarity 0.8 miss every band once in 20 million pairs.
BANDS, ROWS = 32, 4
#: Bands of up to so many sets are compared pair by pair.
SMALL_BAND = 16
_ODD = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, starts: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words; a shorter text is one run."""
    hashes, first = word_hashes(data, starts, SPACES)
    count = len(hashes) - words + 1
    runs = np.zeros(max(count, 0), np.uint64)
    for n in range(words if count > 0 else 0):
        runs += hashes[n : n + count] * _ODD[n]
    runs = mix(runs)
    out = []
    for begin, end in zip(first[:-1], first[1:], strict=True):
        if end - begin >= words:
            found = np.sort(runs[begin : end - words + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            short = hashes[begin:end] * _ODD[: end - begin]
            out.append(mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - begin)) if end > begin else hashes[:0])
    return out


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """A row of BANDS * ROWS coordinates for each set that is not empty.

    In each round every element falls into one coordinate, by hash, with a random value; the least value of the
    earliest round stays. Rounds go on only for sets with open coordinates. After as many rounds as there are
    coordinates, each further round puts all elements into one of them, so that every one fills.
    Two sets agree in a coordinate with a probability equal to their similarity, as tightly concentrated as
    with independent hash functions.
    """
    size = BANDS * ROWS
    filled = np.full((len(sets), size), np.iinfo(np.uint64).max, np.uint64)
    open_sets = np.array([i for i, x in enumerate(sets) if len(x)], np.int64)
    step = 0
    while len(open_sets):
        elements = np.concatenate([sets[i] for i in open_sets])
        row = np.repeat(open_sets, [len(sets[i]) for i in open_sets])
        drawn = mix(elements ^ mix(np.full(1, step, np.uint64)))
        column = (drawn % np.uint64(size)).astype(np.int64) if step < size else np.full(len(row), step - size)
        np.minimum.at(filled.ravel(), row * size + column, (np.uint64(step) << np.uint64(48)) | (drawn >> np.uint64(16)))
        open_sets = open_sets[filled[open_sets].max(axis=1) == np.iinfo(np.uint64).max]
        step += 1
    return filled


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole set and a hash for each band; both are null for an empty set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, limit=1 << 20):
            sets = shingle_sets(*text_bytes(batch.column("text")), words)
            coordinates = sketch(sets).reshape(len(sets), BANDS, ROWS)
            bands = mix((coordinates * _ODD[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                    pa.array([x if len(s) else None for x, s in zip(bands.view(np.int64), sets, strict=True)], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, digest binary, bands array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets have ``percent`` of their union in common."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(byte_slices(batches, "text_a", 1 << 20), "text_b", 1 << 20):
            sides = (shingle_sets(*text_bytes(batch.column(x)), words) for x in ("text_a", "text_b"))
            keep = []
            for one, two in zip(*sides, strict=True):
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sided = pairs.select("a", "b")
    for end in ("a", "b"):
        sided = sided.join(texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return sided.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def pairs_apart(members: DataFrame, key: str, percent: int, also: Column | None = None) -> DataFrame:
    """Pairs with the same ``key``, in different components and of sizes that allow the similarity."""
    one, two = members.alias("one"), members.alias("two")
    sizes = [F.col(f"{x}.n_shingles") for x in ("one", "two")]
    fitting = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    match = (F.col(f"one.{key}") == F.col(f"two.{key}")) & (F.col("one.component") < F.col("two.component")) & fitting
    return one.join(two, match if also is None else match & also).select(F.col("one.doc_id").alias("a"), F.col("two.doc_id").alias("b"))


def pairs_by_rare_shingles(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Every pair of ``members`` (doc_id, component) in different components that can still be similar.

    Each set is put in the order of its shingles' frequency, rarest first. The first shingle that two similar sets
    share stands near the beginning of both: behind it there must be room for all that they have in common.
    Documents that vary one text differ in rare shingles, so most of their pairs never arise.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, limit=1 << 18):
            sets = shingle_sets(*text_bytes(batch.column("text")), words)
            size = [len(x) for x in sets]
            row = pa.array(np.repeat(np.arange(len(sets)), size))
            columns = [batch.column("doc_id").take(row), batch.column("component").take(row), pa.array(np.repeat(size, size))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.concatenate(sets).view(np.int64))], ["doc_id", "component", "n_shingles", "shingle"]
            )

    chosen = texts.join(members, "doc_id").select("doc_id", "component", "text")
    shingles = stored(chosen.mapInArrow(explode, "doc_id long, component long, n_shingles long, shingle long"), "near-duplicates")
    counts = shingles.groupBy("shingle").count()
    rarest = Window.partitionBy("doc_id").orderBy("count", "shingle")
    behind = shingles.join(counts, "shingle").withColumn("behind", F.col("n_shingles") - F.row_number().over(rarest) + 1)
    early = behind.where((100 * F.col("behind") >= percent * F.col("n_shingles")) & (F.col("count") > 1))
    both = F.least(F.col("one.behind"), F.col("two.behind"))
    room = (100 + percent) * both >= percent * (F.col("one.n_shingles") + F.col("two.n_shingles"))
    return pairs_apart(stored(early, "near-duplicates"), "shingle", percent, room)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are similar: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their shingle sets have at least ``percent`` of their union in common, and
    component_id is the smallest doc_id that links reach; the document with that id is kept. Equal sets count as
    one from the start, however many documents share them. Sets that share a band of their sketches are
    candidates: first each is compared with one other that is smallest in most of its bands, which joins large groups
    in linear work. Then every pair in a band that is still in different components is compared; in large bands
    an exact filter on rare shingles finds the pairs that can be similar. All links are confirmed on whole texts.

    Words end at ASCII white space, and A-Z count as a-z. A text with fewer words is one shingle; one
    without words, or null, is linked with nothing. doc_id has to be unique; repeated equal rows are
    returned as often as they come, and rows without a doc_id are left out.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())
    sketches = stored(sketch_documents(docs, words), "near-duplicates")
    some = sketches.where("n_shingles > 0")
    classes = stored(some.groupBy("digest").agg(F.min("doc_id").alias("first")), "near-duplicates")
    firsts = some.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    banded = stored(firsts.select("doc_id", "n_shingles", F.explode("bands").alias("band")), "near-duplicates")

    shared = banded.groupBy("band").agg(F.min("doc_id").alias("star"), F.count("*").alias("sharing"))
    stars = stored(shared.where("sharing > 1").select("band", "star"), "near-duplicates")
    members = stored(banded.join(stars, "band"), "near-duplicates")
    texts = stored(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near-duplicates")

    votes = members.where("doc_id != star").groupBy("doc_id", "star").count()
    nearest = votes.groupBy("doc_id").agg(F.max_by("star", F.struct("count", -F.col("star"))).alias("star"))
    links = stored(similar_pairs(nearest.select(F.col("star").alias("a"), F.col("doc_id").alias("b")), texts, words, percent), "near-duplicates")
    labels = connected_components(links)

    placed = members.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = placed.select("band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
    open_bands = stored(placed.join(split.where("low < high").select("band", "members"), "band"), "near-duplicates")
    small = open_bands.where(F.col("members") <= SMALL_BAND)
    large = open_bands.where(F.col("members") > SMALL_BAND).select("doc_id", "component").distinct()
    pairs = pairs_apart(small, "band", percent).union(pairs_by_rare_shingles(large, texts, words, percent))
    pairs = stored(pairs.distinct(), "near-duplicates")
    more = stored(similar_pairs(pairs, texts, words, percent), "near-duplicates")
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    grouped = classes.join(labels.withColumnRenamed("id", "first"), "first", "left")
    grouped = stored(grouped.select("digest", F.coalesce("component", "first").alias("component_id")), "near-duplicates")
    linked = some.select("doc_id", "n_shingles", "digest").join(grouped, "digest").select("doc_id", "n_shingles", "component_id")
    alone = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_documents(spark, tables_dir), words=4)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates at five-word shingles.

    Of a group the document with the smallest doc_id stays. Rows that share a doc_id, or have none, are judged by their
    texts like all others, each under a 64-bit hash of its place in a stored copy. Texts without words are all kept.
    """
    whole = F.struct(*docs.columns).alias("whole")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), whole), "near-duplicates")
    given, own = F.col("whole.doc_id").cast("long"), F.xxhash64(F.lit("row"), "row")
    repeated = rows.groupBy(given.alias("id")).count().where("id is not null and count > 1").select("id")
    repeated = stored(repeated, "near-duplicates")
    rows = rows.withColumn("id", F.coalesce(given, own))
    if not repeated.isEmpty():
        marked = rows.join(repeated.withColumn("again", F.lit(True)), "id", "left")
        rows = marked.withColumn("id", F.when(F.col("again"), own).otherwise(F.col("id"))).drop("again")
    found = near_duplicates(rows.select(F.col("id").alias("doc_id"), F.col("whole.text").alias("text")))
    kept = found.where("kept").select(F.col("doc_id").alias("id"))
    return rows.join(kept, "id", "left_semi").select("whole.*")
