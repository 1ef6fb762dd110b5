"""Token counts of whole texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.texts import PieceCache, byte_slices, kept_cache, read_documents, safe_pieces, ship_package, vocabulary_file


def _counting_cache(model: str) -> PieceCache:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)

    def lengths(pieces: list[str]) -> list[int]:
        out: list[int] = []
        for i in range(0, len(pieces), 10_000):
            out += [len(x) for x in tokenizer.encode_batch_fast(pieces[i : i + 10_000], add_special_tokens=False)]
        return out

    return PieceCache(lengths)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Byte and token count of each text: columns doc_id, n_bytes, n_tokens.

    ``vocabulary`` is the path of a byte-level BPE file of the tokenizers library. Only lengths leave
    the Python workers. Texts are encoded in batches of about equal bytes, and each text is cut at
    boundaries that no token crosses, so a very long text needs no more memory than many short ones
    and a repeated piece is encoded once. Special tokens written in a text count as the library
    counts them. A null or empty text has 0 bytes and 0 tokens; a null doc_id is kept, and so is
    every repeated row.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    key = ("counts", sha256(model.value.encode()).hexdigest())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = kept_cache(key, lambda: _counting_cache(model.value))
        for batch in byte_slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            pieces = [safe_pieces(x) for x in texts.to_pylist()]
            known = cache.of(pieces)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pc.binary_length(texts).cast(pa.int64()),
                    pa.array([sum(map(known.__getitem__, x)) for x in pieces], pa.int64()),
                ],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024 tokens."""
    counts = count_tokens(read_documents(spark, tables_dir), vocabulary_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
