"""Byte-level BPE encoding that encodes every distinct word of a corpus once, and decoding."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.hashing import SPACES, byte_class
from wardflow.llm.texts import (
    SLICE_BYTES,
    byte_slices,
    content,
    group_count,
    packed_groups,
    read_documents,
    ship_package,
    text_bytes,
    unpacked,
    vocabulary_file,
)

#: Split pattern that belongs to the public rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Most parts that the distinct words are dealt into.
PARTS = 1024

#: Most words that a task keeps with their ids from one batch to the next.
KNOWN_WORDS = 700_000

#: Most words that are encoded as one text.
RUN_WORDS = 50_000

_MAYBE_SPACE = SPACES | byte_class(range(0x1C, 0x20))
# White space outside ASCII, as the number that its bytes make.
_WIDE_SPACES = np.array(
    [
        int.from_bytes(chr(x).encode(), "big")
        for x in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
    ],
    np.uint32,
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def spellings(ranks: dict[bytes, int]) -> pa.Array:
    """The token-byte table: the bytes of every id in turn, null for an id that the vocabulary lacks."""
    tokens: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def _values(starts: np.ndarray, items: np.ndarray) -> pa.Array:
    """A binary column whose values lie back to back in ``items``, from their offsets in bytes (one more at the end)."""
    buffers = [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(items)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)


def _pack_lists(lengths: np.ndarray, items: np.ndarray) -> bytes:
    """Lists of items as one compressed value: their number, their lengths and the items one after another."""
    whole = b"".join(x.tobytes() for x in (np.array([len(lengths)], np.uint32), lengths.astype(np.uint32), items))
    return len(whole).to_bytes(8, "little") + pa.compress(whole, "zstd", asbytes=True)


def _unpack_lists(values: pa.Array, kind: str) -> tuple[list[int], np.ndarray, np.ndarray]:
    """How many lists each packed value holds, where each list starts among all items (one more at the end), and the items."""
    lengths, items = [np.zeros(1, np.uint32)], [np.zeros(0, kind)]
    for value in values.to_pylist():
        whole = pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd", asbytes=True)
        count = int(np.frombuffer(whole, np.uint32, 1)[0])
        lengths.append(np.frombuffer(whole, np.uint32, count, 4))
        items.append(np.frombuffer(whole, kind, -1, 4 + 4 * count))
    return [len(x) for x in lengths[1:]], np.cumsum(np.concatenate(lengths), dtype=np.int64), np.concatenate(items)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of ``data`` before which a text can be cut without parting a match of the split pattern.

    They are white space after anything else: a match holds white space only at its start. The
    separator controls count as neither, because regex libraries class them differently.
    """
    marks = SPACES[data]
    marks[:1] = False
    marks[1:] &= ~_MAYBE_SPACE[data[:-1]]
    wide = np.flatnonzero(marks)
    wide = wide[data[wide - 1] >= 0x80]
    last = sum(data[wide - i].astype(np.uint32) << 8 * (i - 1) for i in (1, 2, 3))
    marks[wide] = ~(np.isin(last, _WIDE_SPACES) | np.isin(last & 0xFFFF, _WIDE_SPACES))
    return marks


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in turn, each with the white space before it, and each text's first word (one more at the end)."""
    data, starts = text_bytes(texts)
    marks = word_starts(data)
    marks[starts[:-1][starts[:-1] < len(data)]] = True
    edges = np.append(np.flatnonzero(marks), len(data))
    return _values(edges, data), np.searchsorted(edges, starts)


def encode_words(words: pa.Array, encode: Callable[[str], list[int]], sizes: np.ndarray, kind: str) -> pa.Array:
    """The token ids of each word, as numbers of one kind back to back.

    Words are encoded in long runs, as texts that can be cut between them, and the tokens' ``sizes`` in bytes tell
    where each word's ids end. A word that cannot follow the one before it begins a run of its own.
    """
    data, edges = content(words)
    begins = edges[:-1][~word_starts(data)[edges[:-1]] | (np.arange(len(words)) % RUN_WORDS == 0)]
    text = data.tobytes()
    runs = pairwise([*begins.tolist(), len(text)])
    ids = np.concatenate([np.zeros(0, kind), *(np.array(encode(text[begin:end].decode()), kind) for begin, end in runs)])
    ends = np.concatenate([[0], np.cumsum(sizes[ids])])
    return _values(np.searchsorted(ends, edges) * ids.itemsize, ids)


def _block_words(table: pa.Table, parts: int) -> tuple[pa.Array, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The distinct words of a block, how many lie in each part of all words, and the texts as places among these words.

    The words are sorted in each part, so their order does not depend on the rows'. The texts come in slices, each with its
    words' places and each text's first word.
    """
    cut = [cut_words(batch.column("text")) for batch in byte_slices(table.select(["text"]).to_batches())]
    coded = pa.concat_arrays([words for words, _ in cut]).dictionary_encode()
    words = coded.dictionary
    data, edges = content(words)
    text = data.tobytes()
    part = np.array([crc32(text[begin:end]) % parts for begin, end in pairwise(edges.tolist())], np.uint16)
    order = pc.array_sort_indices(words).to_numpy()
    order = order[np.argsort(part[order], kind="stable")]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    slices = np.split(place[coded.indices.to_numpy()], np.cumsum([len(words) for words, _ in cut])[:-1])
    return words.take(pa.array(order)), np.bincount(part, minlength=parts), list(zip(slices, (first for _, first in cut), strict=True))


def encode_documents(docs: DataFrame, ranks: Broadcast, docs_per_block: int = 4000) -> DataFrame:
    """Token ids of every whole text: doc_id, n_tokens, ids (little-endian 32-bit).

    ``ranks`` is the broadcast result of ``read_ranks``; a vocabulary's size is fixed. Documents are dealt
    into blocks, packed and compressed. Each block names its distinct words once; the words of all blocks are shuffled by
    word, so that all copies of a word meet in one part and it is encoded once. A part streams through its task, which keeps
    a bounded number of encoded words. The ids go back in the words' order, and the block puts each text together by position.

    A null or empty text has no ids. A null doc_id and repeated rows are kept. An empty table gives none.
    """
    ship_package(docs.sparkSession)
    blocks = group_count(docs, docs_per_block)
    dealt = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.pmod(F.xxhash64(F.lit("blocks"), "doc_id", F.length("text")), F.lit(blocks)).alias("block"),
    )
    dealt = packed_groups(dealt, "block")

    parts = min(max(16, 2 * blocks), PARTS)
    small = "<u2" if len(ranks.value) <= 1 << 16 else "<u4"

    def words(table: pa.Table) -> pa.Table:
        found, counts, _ = _block_words(unpacked(table), parts)
        data, edges = content(found)
        packed = [
            _pack_lists(np.diff(edges[begin : end + 1]), data[edges[begin] : edges[end]])
            for begin, end in pairwise([0, *np.cumsum(counts).tolist()])
        ]
        block = np.full(parts, table.column("block")[0].as_py(), np.int64)
        return pa.table({"block": block, "part": np.arange(parts), "packed": pa.array(packed, pa.binary())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        sizes = pc.fill_null(pc.binary_length(spellings(ranks.value)), 0).to_numpy()
        known = ids = pa.array([], pa.large_binary())
        for batch in byte_slices(batches, "packed", SLICE_BYTES // 4):
            counts, edges, letters = _unpack_lists(batch.column("packed"), "u1")
            # The known words come first, so they keep their places and the new ones follow them.
            coded = pa.concat_arrays([known, _values(edges, letters)]).dictionary_encode()
            new = coded.dictionary.slice(len(known))
            ids = pa.concat_arrays([ids, encode_words(new, encoding.encode_ordinary, sizes, small)])
            data, edges = content(ids.take(coded.indices.slice(len(known))))
            lengths = np.diff(edges) // np.dtype(small).itemsize
            packed = [
                _pack_lists(lengths[begin:end], data[edges[begin] : edges[end]])
                for begin, end in pairwise([0, *np.cumsum(counts).tolist()])
            ]
            yield pa.RecordBatch.from_arrays([batch["block"], batch["part"], pa.array(packed, pa.binary())], batch.schema.names)
            known, ids = coded.dictionary.slice(0, KNOWN_WORDS), ids.slice(0, KNOWN_WORDS)

    def reassemble(table: pa.Table, encoded: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64()), "ids": pa.array([], pa.binary())})
        table = unpacked(table)
        _, _, texts = _block_words(table, parts)
        _, edges, ids = _unpack_lists(encoded.sort_by("part").column("packed"), small)
        known = _values(4 * edges, ids.astype("<u4"))
        joined = []
        for places, first in texts:
            data, edges = content(known.take(pa.array(places)))
            joined.append(_values(edges[first], data).cast(pa.binary()))
        ids = pa.chunked_array(joined)
        n_tokens = pc.divide(pc.binary_length(ids), 4).cast(pa.int64())
        return pa.table({"doc_id": table.column("doc_id"), "n_tokens": n_tokens, "ids": ids})

    packed = "block long, part long, packed binary"
    named = dealt.groupBy("block").applyInArrow(words, packed)
    encoded = named.repartition(parts, "part").mapInArrow(encode, packed)
    return (
        dealt.groupBy("block")
        .cogroup(encoded.groupBy("block"))
        .applyInArrow(reassemble, "doc_id long, n_tokens long, ids binary")
    )


def decode_ids(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The bytes that each value's 32-bit ids stand for in a token-byte table; null stays null."""
    data, starts = content(pc.fill_null(ids, b"").cast(pa.large_binary()))
    if (starts % 4).any():
        raise ValueError("ids are not whole 32-bit numbers")
    spelt = tokens.take(pa.array(data.view("<u4")))
    if spelt.null_count:
        raise ValueError("the vocabulary lacks an id")
    letters, edges = content(spelt)
    decoded = _values(edges[starts // 4], letters).cast(pa.binary())
    return pc.if_else(pc.is_valid(ids), decoded, pa.scalar(None, pa.binary()))


def decode_documents(encoded: DataFrame, ranks: Broadcast) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for, by a join with the token-byte table.

    The table has one row a vocabulary entry and is looked up inside the tasks. Null ids decode to null;
    an id that the vocabulary lacks is an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = spellings(ranks.value)
        for batch in byte_slices(batches, "ids"):
            decoded = decode_ids(batch.column("ids"), tokens)
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(decode, f"{schema}, decoded binary")


def run_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again, as token counts and digests of ids and bytes."""
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken")))
    decoded = decode_documents(encode_documents(read_documents(spark, tables_dir), ranks), ranks)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
