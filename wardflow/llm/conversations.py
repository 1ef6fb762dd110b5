"""Cheapest repair of damaged conversations, found by an auction on the lattice of possible edits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.texts import byte_slices, ship_package

#: Costs of the edits; a message that ends mid-sentence adds one unless it is deleted.
DELETE, INSERT, REROLE = 3, 2, 2
#: What a message can suffer from, the first that holds. The last two have to be deleted.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: Roles by initial. The same numbers tell what the repaired conversation ends in so far; 0 is its start.
OTHER, SYSTEM, USER, ASSISTANT = range(4)
_SPACE = " \t\n\x0b\x0c\r"
#: Messages whose edits are found in one auction.
PIECE = 16
#: What is left to pay at the end, by the last role: an open exchange is completed with insertions.
_END = (0, 2 * INSERT, INSERT, 0)


def _next(last: int) -> int:
    """The role that an insertion or a new role gives: user and assistant take turns, and a user begins."""
    return ASSISTANT if last == USER else USER


def _arcs(codes: bytes, at: int, last: int, left: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """Edits that are open at a message: their initial, the node they lead to, and their cost.

    A node is four times the message's place plus the last role; the node after all others is the end.
    """
    if at == len(codes):
        return [("", 4 * at + 4, left[last])]
    fault, role = divmod(codes[at], 4)
    arcs = [("D", 4 * at + 4 + last, DELETE), ("I", 4 * at + _next(last), INSERT)]
    if fault <= TRUNCATED:
        if role == _next(last) or (role == SYSTEM and last == OTHER):
            arcs.append(("K", 4 * at + 4 + role, fault))
        arcs.append(("R", 4 * at + 4 + _next(last), REROLE + fault))
    return arcs


@lru_cache(maxsize=1 << 14)
def _prices(codes: bytes, left: tuple[int, ...]) -> tuple[list[list[tuple[str, int, int]]], list[int]]:
    """The lattice of a piece, and prices of its nodes that an auction has raised from every last role.

    A path grows from its start to the neighbour that is cheapest by cost and price. Where that costs more than the
    node's own price, the price rises and the path draws back. No price ever exceeds a neighbour's price and the
    cost of going there, so a path that reaches the end is a shortest one, and its arcs are tight. Prices stay
    valid from one start to the next. Every cycle costs something, so the auction ends.
    """
    arcs = [_arcs(codes, at, last, left) for at in range(len(codes) + 1) for last in range(4)]
    end = len(arcs)
    price = [0] * (end + 1)
    for origin in range(4):
        path = [origin]
        while path[-1] != end:
            node = path[-1]
            best, onward = min((cost + price[to], to) for _, to, cost in arcs[node])
            if price[node] == best:
                path.append(onward)
            else:
                price[node] = best
                if len(path) > 1:
                    path.pop()
    return arcs, price


@lru_cache(maxsize=1 << 16)
def _trace(codes: bytes, last: int, left: tuple[int, ...]) -> tuple[str, int]:
    """The ASCII-least cheapest edits of a piece, and the last role after them, along tight arcs."""
    arcs, price = _prices(codes, left)
    end = len(arcs)
    open_to = {end}
    # A tight arc leads to a lower price, or at no cost to a later message.
    for node in sorted(range(end), key=lambda x: (price[x], -x // 4)):
        if any(to in open_to and price[node] == cost + price[to] for _, to, cost in arcs[node]):
            open_to.add(node)
    edits, node = [], last
    while node < end - 4:
        edit, node = min((e, to) for e, to, cost in arcs[node] if to in open_to and price[node] == cost + price[to])
        edits.append(edit)
    return "".join(edits), node % 4


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that turn messages into ``(s?(ua)+)?``; ties give the ASCII-least.

    Each message is a byte: four times its fault plus its role. A long conversation is cut into pieces: what is left to
    pay after each of them, by the last role, goes from the last piece to the first, and the edits are traced forwards.
    """
    pieces = [codes[i : i + PIECE] for i in range(0, len(codes), PIECE)]
    left, base = [_END], 0
    for piece in reversed(pieces):
        cost = _prices(piece, left[-1])[1][:4]
        base += min(cost)
        left.append(tuple(x - min(cost) for x in cost))
    total = base + left.pop()[OTHER]
    edits, last = [], OTHER
    for piece in pieces:
        some, last = _trace(piece, last, left.pop())
        edits.append(some)
    return total, "".join(edits) + ("", "II", "I", "")[last]


class _Conversation:
    """One conversation as it streams by: first a code for each message, then the messages themselves."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.codes, self.turns = conv_id, bytearray(), []
        self.distinct = self.at = 0
        self.edits: str | None = None
        self.cost, self.last, self.digest, self.lines = 0, OTHER, sha256(), 0

    def note(self, code: int, turn: int | None) -> None:
        self.codes.append(code)
        if turn is not None and turn != (self.turns[-1] if self.turns else None):
            self.turns = [*self.turns[:1], turn]
            self.distinct += 1

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
        self.lines += 1

    def _insertions(self) -> None:
        while self.at < len(self.edits) and self.edits[self.at] == "I":
            self.last = _next(self.last)
            self._write("assistant" if self.last == ASSISTANT else "user", "")
            self.at += 1

    def take(self, code: int, role: str, text: str) -> None:
        """Apply the edits up to a message, and the one that it gets."""
        if self.edits is None:
            self.cost, self.edits = cheapest_edits(bytes(self.codes))
        self._insertions()
        edit = self.edits[self.at]
        self.at += 1
        if edit != "D":
            self.last = code % 4 if edit == "K" else _next(self.last)
            self._write(role if edit == "K" else "assistant" if self.last == ASSISTANT else "user", text)

    def result(self) -> dict:
        if self.edits is None:
            self.edits = ""
        self._insertions()
        roles = bytes(x % 4 for x in self.codes)
        follows = sum(roles.count(bytes(x)) for x in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)))
        faults = [x // 4 for x in self.codes]
        return {
            "conv_id": self.conv_id,
            "gaps": self.turns[-1] - self.turns[0] + 1 - self.distinct if self.turns else 0,
            "blank": faults.count(BLANK),
            "duplicate": faults.count(DUPLICATE),
            "truncated": faults.count(TRUNCATED),
            "illegal": max(len(roles) - 1, 0) - follows,
            "cost": self.cost,
            "audit": self.edits,
            "repaired_sha256": self.digest.hexdigest(),
        }


REPAIRS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def repair_conversations(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of each conversation and its cheapest repair into exchanges of user and assistant.

    ``messages`` has conv_id, turn, role and text; ``conversations`` names, by conv_id, all that may be reported on,
    so that one without messages gives a row too: zeros, no edits and the digest of nothing. Messages are taken by turn,
    nulls first, then by role and text. Their first fault counts: blank, duplicate (role and text came
    earlier), or truncated (no closing ``.``, ``!`` or ``?``). Edits keep a message, give it another role, delete it or
    insert an empty one; ``audit`` lists their initials and ``repaired_sha256`` is of the repaired ``role:text`` lines.
    ``gaps`` counts missing turns and ``illegal`` neighbours whose roles cannot follow each other.

    A null role or text counts as one space. Repeated rows are duplicates; a null conv_id is a conversation of its own.

    The digest depends on all messages in order, so a conversation streams through one task. Spark sorts its
    messages behind their one-byte codes; the task keeps the codes and a byte for each edit, never the texts.
    """
    ship_package(messages.sparkSession)
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    named = conversations.select(F.col("conv_id").cast("long")).distinct()
    rows = rows.withColumn("named", F.lit(False)).unionByName(named.withColumn("named", F.lit(True)), allowMissingColumns=True)

    # Both windows and the stream need no more than this one shuffle, by conversation.
    same = Window.partitionBy("conv_id", "named", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    bare = F.btrim("text", F.lit(_SPACE))
    fault = (
        F.when(bare == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    initial = F.substring("role", 1, 1)
    number = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    coded = (
        rows.repartition("conv_id")
        .withColumn("digest", F.md5("text"))
        .withColumn("copy", F.row_number().over(same))
        .withColumn("code", F.when(~F.col("named"), 4 * fault + number))
        .withColumn("pass", F.explode(F.when(F.col("named"), F.array(F.lit(0))).otherwise(F.array(F.lit(1), F.lit(2)))))
        .withColumn("text", F.when(F.col("pass") == 2, F.col("text")))
        .sortWithinPartitions("conv_id", "pass", F.asc_nulls_first("turn"), "role", "digest", "copy")
        .select("conv_id", "pass", "turn", "code", "role", "text")
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(x.split()[0], pa.string() if x.endswith("string") else pa.int64()) for x in REPAIRS.split(", ")])
        one: _Conversation | None = None
        for batch in byte_slices(batches):
            done = []
            for conv_id, step, turn, code, role, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if one is None or one.conv_id != conv_id:
                    if one is not None:
                        done.append(one.result())
                    one = _Conversation(conv_id)
                if step == 1:
                    one.note(code, turn)
                elif step == 2:
                    one.take(code, role, text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if one is not None:
            yield pa.RecordBatch.from_pylist([one.result()], schema)

    return coded.mapInArrow(repair, REPAIRS)
