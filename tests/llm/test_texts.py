"""Packing, counting and encoding against the tokenizer libraries themselves. All texts are made up."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from wardflow.llm import bpe, packing, token_counts
from wardflow.llm.texts import safe_pieces, vocabulary_file

TEXTS = [
    "Plain words, twice: plain words.", "", None, "  two  blanks \n\n and\tTABS   ", "it's <|endoftext|> <|ENDOFTEXT|>",
    "ÄÖÜ straße Σίσυφος İstanbul été", "日本語のテキスト 123,456.7", "a\x1cb \x1d c", "x" * 3000, "word " * 3000, "Plain words, twice: plain words.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, "clash") for i, x in enumerate(TEXTS)] + [(None, "no id", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = vocabulary_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        text = text or ""
        assert found[i] == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids)), text[:40]


def test_packed_pieces_hold_every_id_once_and_leave_no_gaps(docs):
    from tokenizers import Tokenizer

    path = vocabulary_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path, length=64).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], (text or "")[:40]
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    assert packing.first_fit_decreasing([4, 7, 3, 6], 10) == ([1, 0, 0, 1], [6, 0, 7, 0])
    assert packing.first_fit_decreasing([], 10) == ([], [])


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, docs):
    import tiktoken

    table = bpe.read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    ranks = spark.sparkContext.broadcast(table)
    found = bpe.decode_documents(bpe.encode_documents(docs, ranks, docs_per_block=3), ranks).collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        ids = np.array(encoding.encode_ordinary(text), "<u4").tobytes()
        assert (sha256(r.ids).digest(), bytes(r.decoded)) == (sha256(ids).digest(), text.encode())


def test_a_batch_of_words_takes_one_call_of_the_encoder():
    import tiktoken

    table = bpe.read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    calls = []

    def encode(text):
        calls.append(text)
        return encoding.encode_ordinary(text)

    found = [" the", "\tword's", " no123", "\n\n  été", " 日本語", "  of"]
    sizes = np.array([len(x) for x in sorted(table, key=table.get)])
    ids = bpe.encode_words(pa.array([x.encode() for x in found], pa.large_binary()), encode, sizes, "<u2")
    assert [np.frombuffer(x, "<u2").tolist() for x in ids.to_pylist()] == [encoding.encode_ordinary(x) for x in found]
    assert len(calls) == 1


def test_words_cut_from_any_white_space_encode_like_the_text():
    import tiktoken

    table = bpe.read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    sizes = np.array([len(x) for x in sorted(table, key=table.get)])
    letters = "   \n\t\r\x0b\x1c\x1f\x85\xa0\u1680\u2003\u200b\u2028\u202f\u205f\u3000ab1é's.—à日"
    dice = random.Random(7)
    texts = ["".join(dice.choices(letters, k=dice.randint(0, 12))) for _ in range(5000)]
    words, first = bpe.cut_words(pa.array(texts))
    ids = bpe.encode_words(words, encoding.encode_ordinary, sizes, "<u4").to_pylist()
    for text, begin, end in zip(texts, first[:-1], first[1:], strict=True):
        assert np.frombuffer(b"".join(ids[begin:end]), "<u4").tolist() == encoding.encode_ordinary(text), repr(text)


def test_missing_ids_decode_to_null_and_unknown_ones_are_refused():
    tokens = bpe.spellings({b"a": 0, b"bc": 2})
    ids = [np.array(x, "<u4").tobytes() for x in ([2, 0, 2], [], [1])]
    assert bpe.decode_ids(pa.array([None, *ids[:2]], pa.binary()), tokens).to_pylist() == [None, b"bcabc", b""]
    with pytest.raises(ValueError):
        bpe.decode_ids(pa.array(ids[2:], pa.binary()), tokens)


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    assert token_counts.count_tokens(none, vocabulary_file("byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(none, vocabulary_file("word_bpe_49k.json")).count() == 0


def test_pieces_join_to_the_text():
    assert all("".join(safe_pieces(x or "")) == (x or "") for x in TEXTS)
