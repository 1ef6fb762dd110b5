"""Packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import functools
import re
import zlib
from array import array
from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.texts import PieceCache, byte_slices, group_count, kept_cache, read_documents, ship_package, vocabulary_file

PACKED = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def first_fit_decreasing(sizes: Iterable[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin of each item and its offset there, placing longer items first into the first bin with room.

    A tournament tree over the bins holds the largest free space below each node, so the
    first bin with room is found in log2(bins) steps.
    """
    sizes = list(sizes)
    width = 1
    while width < len(sizes):
        width *= 2
    free = [capacity] * (2 * width)
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, node = sizes[item], 1
        while node < width:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - width, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


# Latin letters, then punctuation other than the apostrophe, which can begin a suffix such as 's.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else from 256 up."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [x for x in range(256) if x not in printing]
    return {x: chr(x) for x in printing} | {x: chr(256 + i) for i, x in enumerate(rest)}


def _words(text: str) -> list[str]:
    """A text cut at blanks and line ends, which the tokenizer drops, and lower-cased where that changes no id.

    Latin-1 letters lower-case one by one and never compose; a special token written in capitals
    must not turn into one.
    """
    text = text.replace("\n", " ")
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text.split(" ")
    return (text if "<|" in text else text.lower()).split(" ")


def _id_cache(model: str) -> PieceCache:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenize, letters = tokenizer.model.tokenize, _byte_letters()

    @functools.lru_cache(200_000)
    def merged(word: str) -> bytes:
        """Ids of one word that the tokenizer would neither normalise further nor split."""
        written = word if word.isascii() else word.encode().decode("latin-1").translate(letters)
        return array("I", [x.id for x in tokenize(written)]).tobytes() if word else b""

    def ids(pieces: list[str]) -> list[bytes]:
        """A plain word takes only the BPE step of the tokenizer; every other piece takes all of its steps."""
        plain = [_PLAIN.fullmatch(x) for x in pieces]
        out = [merged(x[1].lower()) + merged(x[2]) if x else b"" for x in plain]
        rest = [i for i, x in enumerate(plain) if not x]
        for begin in range(0, len(rest), 10_000):
            part = rest[begin : begin + 10_000]
            encoded = tokenizer.encode_batch_fast([pieces[i] for i in part], add_special_tokens=False)
            for i, found in zip(part, encoded, strict=True):
                out[i] = array("I", found.ids).tobytes()
        return out

    return PieceCache(ids)


def pack_documents(
    docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1, docs_per_group: int = 2000
) -> DataFrame:
    """Pack each document's token ids, ended by ``end_id``, into sequences of at most ``length`` ids.

    ``vocabulary`` is the path of a tokenizers file that drops white space between words. Documents are
    dealt into random groups of about ``docs_per_group``, and each group is packed by itself: runs of
    ``length`` ids fill sequences of their own, and the rests are packed by first-fit decreasing.
    Returns a row for each piece: doc_id, start (the document's ids before it), length, ids_crc32
    (of its little-endian 32-bit ids), doc_tokens, sequence_id, offset and the ids themselves.

    A null or empty text is one piece that holds only ``end_id``. Rows that share a doc_id, or have none,
    are packed one by one. An empty table gives no pieces.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    key = ("ids", sha256(model.value.encode()).hexdigest())
    groups = group_count(docs, docs_per_group)
    end = array("I", [end_id]).tobytes()

    def pack(table: pa.Table) -> pa.Table:
        cache = kept_cache(key, lambda: _id_cache(model.value))
        group = table.column("group")[0].as_py()
        encoded: list[bytes] = []
        for batch in byte_slices(table.select(["text"]).to_batches()):
            pieces = [_words(x or "") for x in batch.column("text").to_pylist()]
            known = cache.of(pieces)
            encoded += [b"".join(map(known.__getitem__, x)) + end for x in pieces]
        cuts = [(doc, at) for doc, ids in enumerate(encoded) for at in range(0, len(ids) // 4, length)]
        chunks = [encoded[doc][4 * at : 4 * (at + length)] for doc, at in cuts]
        bins, offsets = first_fit_decreasing((len(x) // 4 for x in chunks), length)
        return pa.table(
            {
                "doc_id": table.column("doc_id").take(pa.array([doc for doc, _ in cuts], pa.int64())),
                "start": pa.array([at for _, at in cuts], pa.int64()),
                "length": pa.array([len(x) // 4 for x in chunks], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(x) for x in chunks], pa.int64()),
                "doc_tokens": pa.array([len(encoded[doc]) // 4 for doc, _ in cuts], pa.int64()),
                "sequence_id": pa.array((group << 32) + np.array(bins, np.int64)),
                "offset": pa.array(offsets, pa.int64()),
                "ids": pa.array(chunks, pa.binary()),
            }
        )

    dealt = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.pmod(F.xxhash64(F.lit("packing"), "doc_id", F.length("text")), F.lit(groups)).alias("group"),
    )
    return dealt.groupBy("group").applyInArrow(pack, PACKED)


def run_sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2,048 ids, as a row for each piece."""
    packed = pack_documents(read_documents(spark, tables_dir), vocabulary_file("word_bpe_49k.json"))
    return packed.drop("ids")


def pack_kept(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The given documents packed into sequences of 2,048 ids, with the ids."""
    return pack_documents(docs, vocabulary_file("word_bpe_49k.json"))
