"""Conversation repair against a search over all edits. The chat turns are made up for the test."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

import pytest

from wardflow.llm import conversations as C


def _brute(codes: bytes) -> tuple[int, str]:
    """The least (cost, edits) over every sequence of edits, cheapest first."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(codes) and last in (0, C.ASSISTANT):
            return cost, edits
        turn = C.ASSISTANT if last == C.USER else C.USER
        heapq.heappush(heap, (cost + 2, edits + "I", at, turn))
        if at < len(codes):
            fault, role = divmod(codes[at], 4)
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last))
            if fault < 2:
                heapq.heappush(heap, (cost + 2 + fault, edits + "R", at + 1, turn))
                if role == turn or (role == C.SYSTEM and last == 0):
                    heapq.heappush(heap, (cost + fault, edits + "K", at + 1, role))


def test_edits_are_the_cheapest_and_least_at_every_length():
    rnd = random.Random(5)
    for size in [*range(0, 12), *([15, 16, 17, 33, 60] * 8)] * 6:
        codes = bytes(rnd.choice([0, 0, 0, 1, 3]) * 4 % 16 + rnd.choice([0, 1, 2, 2, 3, 3]) for _ in range(size))
        assert C.cheapest_edits(codes) == _brute(codes), list(codes)


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "It stops here"), (2, 4, "user", "\x0b \t"),
        (3, None, None, None), (3, 5, "assistant", "So."),
        (None, 1, "user", "No conversation id."), (None, 2, "tool", "42."),
    ]
    messages = spark.createDataFrame([(*x, "clash") for x in rows], "conv_id long, turn long, role string, text string, code string")
    named = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "conv_id long")
    return {r.conv_id: r for r in C.repair_conversations(messages, named).collect()}


def _digest(*lines: str) -> str:
    return sha256("\n".join(lines).encode()).hexdigest()


def test_a_sound_conversation_is_kept(repaired):
    lines = ("system:Be kind.", "user:Hello there.", "assistant:Hi!")
    assert repaired[1][1:] == (0, 0, 0, 0, 0, 0, "KKK", _digest(*lines))


def test_faults_are_counted_once_and_repaired(repaired):
    assert repaired[2][1:] == (2, 1, 1, 1, 1, 7, "KDKD", _digest("user:One?", "assistant:It stops here"))


def test_nulls_count_as_a_space_and_missing_messages_as_none(repaired):
    assert repaired[3][1:] == (0, 1, 0, 0, 1, 5, "DIK", _digest("user:", "assistant:So."))
    assert repaired[4][1:] == (0, 0, 0, 0, 0, 0, "", _digest())
    assert repaired[None][1:] == (0, 0, 0, 0, 1, 2, "KR", _digest("user:No conversation id.", "assistant:42."))
    assert len(repaired) == 5


def test_empty_tables_give_no_rows(spark):
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert C.repair_conversations(messages, messages).count() == 0
