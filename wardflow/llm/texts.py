"""Helpers that the text operators share: byte-bounded batches, stored tables, tokenizer pieces."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import new_run_dir

#: Text handled at once inside a task; a longer single text is handled alone.
SLICE_BYTES = 4 << 20


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once an application, so that their Python workers can import it."""
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        folder = tempfile.mkdtemp(prefix="package-")
        name = os.path.basename(package)
        context.addPyFile(shutil.make_archive(f"{folder}/{name}", "zip", os.path.dirname(package), name))
        _SHIPPED.add(context.applicationId)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write rows to a fresh shared folder and read them back, which cuts the lineage.

    Readers on any executor find the files, so a lost executor costs no recomputation.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def neutral_names(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The rows under column names that clash with no operator's, but for text, and the columns to select to undo it."""
    names = [x if x == "text" else f"column_{i}" for i, x in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(name).alias(x) for name, x in zip(names, docs.columns, strict=True)]


def content(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a large_string or large_binary column as one byte array, and where each starts (one more at the end)."""
    starts = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1, values.offset * 8)
    data = values.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each starts (one more at the end); null is empty."""
    return content(pc.fill_null(column, "").cast(pa.large_string()))


def byte_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, whatever the rows' lengths."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
            if end > begin:
                yield batch.slice(begin, end - begin)


def group_count(docs: DataFrame, per_group: int, group_bytes: int = 32 << 20) -> int:
    """How many even groups hold about ``per_group`` texts each, or ``group_bytes`` if the texts are long."""
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    return max(1, rows // per_group, size // group_bytes)


def packed_groups(rows: DataFrame, key: str) -> DataFrame:
    """Rows packed for a shuffle by ``key``: each value holds the rows of one group that lay close together, compressed."""
    ship_package(rows.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        how = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
        for batch in byte_slices(batches, limit=2 * SLICE_BYTES):
            group = batch.column(key).to_numpy()
            order = np.argsort(group, kind="stable")
            begins = np.flatnonzero(np.diff(group[order], prepend=group[order[0]] - 1))
            packed = []
            for some in np.split(order, begins[1:]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=how) as writer:
                    writer.write_batch(batch.take(pa.array(some)))
                packed.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(group[order][begins]), pa.array(packed, pa.binary())], [key, "packed"])

    return rows.mapInArrow(pack, f"{key} long, packed binary")


def unpacked(table: pa.Table) -> pa.Table:
    """The rows that ``packed_groups`` packed."""
    return pa.concat_tables([pa.ipc.open_stream(x.as_py()).read_all() for x in table.column("packed")])


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# White space that a blank may not be cut from: a blank with white space on both sides.
_WITHIN_SPACE = re.compile(r"\s (?=\s|\Z)|[\x1c-\x1f]|[^\S \n]")
_CONTROL = re.compile(r"[\x1c-\x1f]")
_SPACE_THEN_REST = re.compile(r"\s*\S+|\s+")


def safe_pieces(text: str) -> list[str]:
    """Cut a text where no token of a byte-level BPE with the usual split pattern can cross.

    Such a pattern matches a word with at most one blank before it, so a cut between a
    word and the white space after it never parts a match. Each piece can be encoded by itself and
    the results joined. A text with separator controls, which regex libraries class differently,
    stays whole.
    """
    if _WITHIN_SPACE.search(text):
        return [text] if _CONTROL.search(text) else _SPACE_THEN_REST.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + x for x in rest]]


class PieceCache:
    """What each distinct piece of text encodes to, kept by a Python worker across tasks.

    At ``limit`` pieces it forgets the later half, so memory stays bounded: common pieces are seen early
    and stay, and a forgotten one is encoded again when it comes up.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = 700_000) -> None:
        self.encode, self.limit, self.known = encode, limit, {}

    def of(self, pieces: list[list[str]]) -> dict:
        """A mapping that holds every given piece."""
        wanted = set().union(*pieces)
        new = wanted.difference(self.known)
        if len(self.known) + len(new) > self.limit:
            self.known = dict(islice(self.known.items(), self.limit // 2))
            new = wanted.difference(self.known)
        listed = list(new)
        self.known.update(zip(listed, self.encode(listed), strict=True))
        return self.known


_KEPT: dict[tuple, PieceCache] = {}


def kept_cache(key: tuple, make: Callable[[], PieceCache]) -> PieceCache:
    """The cache that this Python worker keeps under a key."""
    if key not in _KEPT:
        _KEPT[key] = make()
    return _KEPT[key]
