"""Removal of passages that an earlier document already holds, by sorting sampled suffixes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.hashing import mix, prefix_sums, run_hashes
from wardflow.llm.texts import byte_slices, group_count, packed_groups, read_documents, ship_package, text_bytes, unpacked

#: Length in bytes of a passage that counts as repeated, and of the lead by which suffixes are sampled.
PASSAGE, LEAD = 50, 16
_BEFORE = PASSAGE - LEAD
_SLICE = 1 << 20


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :])


@dataclass
class Suffixes:
    """Sampled suffixes of some texts: where each starts, and what surrounds it in its own text.

    In every passage the suffix whose lead has the least hash is sampled, so equal passages
    have a sampled suffix at the same place, and a match can be found from those suffixes alone.
    """

    text: np.ndarray  # number of the text
    at: np.ndarray  # offset in the texts' bytes
    lead: np.ndarray  # hash of the first LEAD bytes
    before: np.ndarray  # bytes of context before, at most PASSAGE - LEAD
    after: np.ndarray  # bytes of context from here on, at most PASSAGE
    context: np.ndarray  # hash of all that context


def sample_suffixes(data: np.ndarray, starts: np.ndarray) -> Suffixes:
    nothing = np.zeros(0, np.int64)
    if len(data) < PASSAGE:
        return Suffixes(nothing, nothing, nothing.view(np.uint64), nothing, nothing, nothing)
    sums = prefix_sums(data)
    leads = run_hashes(sums, np.arange(len(data) - LEAD + 1), LEAD) | np.uint64(1)
    least = _sliding(leads, _BEFORE + 1, np.minimum)
    room = np.zeros(len(data) + 1, np.int64)
    long = np.diff(starts) >= PASSAGE
    np.add.at(room, starts[:-1][long], 1)
    np.add.at(room, starts[1:][long] - PASSAGE + 1, -1)
    least[np.cumsum(room)[: len(least)] == 0] = 0
    edge = np.zeros(_BEFORE, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), _BEFORE + 1, np.maximum) == leads)
    text = np.searchsorted(starts, at, "right") - 1
    before = np.minimum(at - starts[text], _BEFORE)
    after = np.minimum(starts[text + 1] - at, PASSAGE)
    around = run_hashes(sums, at - before, before + after) + (before * 64 + after).astype(np.uint64)
    return Suffixes(text, at, leads[at], before, after, mix(around).view(np.int64))


def _documents(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Suffixes]]:
    """Slices of a block: each text's place in the order of documents, their bytes, starts and sampled suffixes."""
    for batch in byte_slices(table.select(["place", "text"]).to_batches(), limit=_SLICE):
        data, starts = text_bytes(batch.column("text"))
        yield batch.column("place").to_numpy(), data, starts, sample_suffixes(data, starts)


def _copies(table: pa.Table) -> np.ndarray:
    """The rows whose whole text an earlier document of the same block has."""
    if not table.num_rows:
        return np.zeros(0, bool)
    digest = table.column("digest").combine_chunks().dictionary_encode()
    number = (digest.combine_chunks() if isinstance(digest, pa.ChunkedArray) else digest).indices.to_numpy()
    place = table.column("place").to_numpy()
    first = np.full(number.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, number, place)
    return place > first[number]


def _among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values a sorted array holds, and where."""
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[place] == values, place


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _binary(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> pa.Array:
    """Pieces of a byte array as binary values."""
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    take = np.repeat(begin - offsets[:-1], size) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data[take])])


def earliest_holders(before: pa.Array, suffix: pa.Array, holder: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """For each context, runs of its passages: the place of the first document that holds them, and their number.

    Passages are taken from the one that starts latest to the one that starts earliest.
    """
    behind = np.array([len(x) for x in before.to_pylist()], np.int64)
    whole = pa.array([a + b for a, b in zip(before.to_pylist(), suffix.to_pylist(), strict=True)], pa.binary())
    starts = np.frombuffer(whole.buffers()[1], np.int32, len(whole) + 1).astype(np.int64)
    sums = prefix_sums(np.frombuffer(whole.buffers()[2], np.uint8)[: starts[-1]])
    last = np.minimum(behind, np.diff(starts) - PASSAGE)
    count = last + 1
    first = np.concatenate([[0], np.cumsum(count)])
    row = np.repeat(np.arange(len(count)), count)
    begin = starts[row] + last[row] - (np.arange(first[-1]) - first[row])
    _, same = np.unique(run_hashes(sums, begin, PASSAGE), return_inverse=True)
    least = np.full(same.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, same, holder[row])
    found = least[same]
    change = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (found[1:] != found[:-1])]))
    edges = pa.array(np.searchsorted(change, first), pa.int32())
    lengths = np.diff(np.append(change, len(row))).astype(np.int8)
    return pa.ListArray.from_arrays(edges, pa.array(found[change])), pa.ListArray.from_arrays(edges, pa.array(lengths))


def remove_repeats(
    docs: DataFrame, docs_per_block: int = 4000, whole_characters: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Cut from each text every byte of a 50-byte passage that also stands in a document with a smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal runs of removed bytes), removed (their starts
    and ends, in turn) and kept (the remaining bytes). With ``whole_characters``, a character of several bytes
    goes only if all of them do, so that what is kept is text again. Columns named by ``carry`` come along in a
    struct ``carried``.

    Equal texts meet in one block and count there as one, but for texts that more than a thousandth of all
    documents have, which are spread. Suffixes are sampled so that every passage has one at a place that its content decides. Blocks of
    documents exchange the hashes of the suffixes' leads; only suffixes whose lead occurs again go on, one for
    each distinct context in a block with the first document that holds it. Spark samples splitters, partitions
    the suffixes by their leading bytes and sorts them; equal leads stay in one partition, and groups that
    cross a batch's boundary are put together. There the first holder of every passage is found and
    sent back to the blocks.

    A null or shorter text keeps all its bytes. Any 64-bit doc_id will do. Rows that share a doc_id do not count as earlier
    than each other, and rows without one come last, beside the greatest possible doc_id. Every row gives one row.
    """
    ship_package(docs.sparkSession)
    rows = docs.count()
    blocks = group_count(docs, docs_per_block)
    parts = max(32, 2 * blocks)
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    common = docs.groupBy(digest.alias("common")).count().where(F.col("count") > max(1, rows // 1000)).select("common")
    dealt = (
        docs.select("doc_id", "text", digest.alias("digest"), (F.struct(*carry) if carry else F.lit(0)).alias("carried"))
        .join(F.broadcast(common), F.col("digest") == F.col("common"), "left")
        .select(
            F.col("doc_id").cast("long"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("place"),
            "text",
            "digest",
            "carried",
            F.pmod(F.when(F.col("common").isNull(), F.xxhash64("digest")).otherwise(F.xxhash64("doc_id")), F.lit(blocks)).alias("block"),
        )
    )
    kind = dict(dealt.dtypes)["carried"]
    dealt = packed_groups(dealt, "block")

    def leads(packed: pa.Table) -> pa.Table:
        table = unpacked(packed)
        own = table.filter(pa.array(~_copies(table)))
        found = np.unique(np.concatenate([np.unique(x.lead) for *_, x in _documents(own)]))
        part = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        some = np.flatnonzero(np.diff(edges))
        values = [found[edges[x] : edges[x + 1]].tobytes() for x in some]
        block = np.full(len(some), table.column("block")[0].as_py(), np.int64)
        return pa.table({"part": some, "block": block, "leads": pa.array(values, pa.binary())})

    def shared(table: pa.Table) -> pa.Table:
        each = [np.frombuffer(x, np.uint64) for x in table.column("leads").to_pylist()]
        every = np.sort(np.concatenate(each))
        again = np.unique(every[1:][every[1:] == every[:-1]])
        values = [x[_among(x, again)[0]].tobytes() for x in each]
        some = pa.array([bool(x) for x in values])
        return pa.table({"block": table.column("block"), "leads": pa.array(values, pa.binary())}).filter(some)

    def contexts(packed: pa.Table, elsewhere: pa.Table) -> pa.Table:
        table = unpacked(packed)
        known = np.sort(_joined(elsewhere.column("leads"), np.uint64))
        slices = list(_documents(table.filter(pa.array(~_copies(table)))))
        if slices:
            lead = np.concatenate([x.lead for *_, x in slices])
            holder = np.concatenate([place[x.text] for place, _, _, x in slices])
            order = np.argsort(lead, kind="stable")
            begins = np.flatnonzero(np.concatenate([[True], lead[order][1:] != lead[order][:-1]])[: len(order)])
            if len(begins):
                some = np.minimum.reduceat(holder[order], begins) != np.maximum.reduceat(holder[order], begins)
                known = np.union1d(known, lead[order][begins[some]])
        out = []
        for place, data, _, found in slices:
            chosen = np.flatnonzero(_among(found.lead, known)[0])
            chosen = chosen[np.lexsort((place[found.text[chosen]], found.context[chosen]))]
            context = found.context[chosen]
            chosen = chosen[np.concatenate([[True], context[1:] != context[:-1]])[: len(chosen)]]
            at, before, after = found.at[chosen], found.before[chosen], found.after[chosen]
            out.append(
                pa.table(
                    {
                        "context": found.context[chosen],
                        "holder": place[found.text[chosen]],
                        "before": _binary(data, at - before, before),
                        "suffix": _binary(data, at, after),
                    }
                )
            )
        if not out:
            return pa.table({k: pa.array([], t) for k, t in (("block", pa.int64()), ("context", pa.int64()), ("holder", pa.int64()), ("before", pa.binary()), ("suffix", pa.binary()))})
        whole = pa.concat_tables(out).sort_by([("context", "ascending"), ("holder", "ascending")])
        context = whole.column("context").to_numpy()
        whole = whole.filter(pa.array(np.concatenate([[True], context[1:] != context[:-1]])[: len(context)]))
        block = np.full(whole.num_rows, table.column("block")[0].as_py(), np.int64)
        return whole.add_column(0, "block", pa.array(block))

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None

        def solved(table: pa.Table) -> Iterator[pa.RecordBatch]:
            if table.num_rows:
                one = table.combine_chunks().to_batches()[0]
                runs = earliest_holders(one.column("before"), one.column("suffix"), one.column("holder").to_numpy())
                names = ["block", "context", "holders", "lengths"]
                yield pa.RecordBatch.from_arrays([one.column("block"), one.column("context"), *runs], names)

        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            last = rest.column("suffix")[-1].as_py()[:LEAD]
            low, high = 0, rest.num_rows - 1
            while low < high:
                middle = (low + high) // 2
                low, high = (low, middle) if rest.column("suffix")[middle].as_py()[:LEAD] >= last else (middle + 1, high)
            yield from solved(rest.slice(0, low))
            rest = rest.slice(low)
        if rest is not None:
            yield from solved(rest)

    def cut(packed: pa.Table, solved: pa.Table) -> pa.Table:
        table = unpacked(packed)
        solved = solved.sort_by("context").combine_chunks()
        known = solved.column("context").to_numpy()
        runs = solved.column("holders").combine_chunks()
        edges = runs.offsets.to_numpy().astype(np.int64)
        holders, lengths = runs.values.to_numpy(), solved.column("lengths").combine_chunks().values.to_numpy()
        removed, kept, sizes = [], [], []
        copies = _copies(table)
        for place, data, starts, found in _documents(table):
            held, row = _among(found.context, known)
            chosen, row = np.flatnonzero(held), row[held]
            count = edges[row + 1] - edges[row] if len(row) else row
            owner = np.repeat(np.arange(len(row)), count)
            first = np.cumsum(count) - count
            run = edges[row][owner] + np.arange(len(owner)) - first[owner] if len(row) else row
            length = lengths[run].astype(np.int64)
            done = np.cumsum(length)
            done = done - length - (done - length)[first][owner] if len(row) else done
            own = chosen[owner]
            latest = found.at[own] - np.maximum(PASSAGE - found.after[own], 0) - done
            earlier = holders[run] < place[found.text[own]]
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, (latest - length + 1)[earlier], 1)
            np.add.at(change, (latest + PASSAGE)[earlier], -1)
            size = np.diff(starts)
            copied = copies[len(sizes) : len(sizes) + len(size)] & (size >= PASSAGE)
            gone = (np.cumsum(change)[:-1] > 0) | np.repeat(copied, size)
            if whole_characters and len(data):
                letters = np.flatnonzero(data & 0xC0 != 0x80)
                gone = np.repeat(np.logical_and.reduceat(gone, letters), np.diff(np.append(letters, len(data))))
            for begin, end in zip(starts[:-1], starts[1:], strict=True):
                part = gone[begin:end]
                removed.append(np.flatnonzero(np.diff(np.concatenate([[False], part, [False]]).astype(np.int8))))
                kept.append(data[begin:end][~part].tobytes())
                sizes.append(end - begin)
        ends = np.cumsum([0, *map(len, removed)])
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_bytes": pa.array(sizes, pa.int64()),
                "n_removed": pa.array([n - len(x) for n, x in zip(sizes, kept, strict=True)], pa.int64()),
                "n_spans": pa.array([len(x) // 2 for x in removed], pa.int64()),
                "removed": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *removed]))),
                "kept": pa.array(kept, pa.binary()),
                "carried": table.column("carried"),
            }
        )

    by_block = dealt.groupBy("block")
    again = by_block.applyInArrow(leads, "part long, block long, leads binary").groupBy("part")
    elsewhere = again.applyInArrow(shared, "block long, leads binary")
    suffixes = by_block.cogroup(elsewhere.groupBy("block")).applyInArrow(
        contexts, "block long, context long, holder long, before binary, suffix binary"
    )
    solved = (
        suffixes.repartitionByRange(F.substring("suffix", 1, LEAD))
        .sortWithinPartitions("suffix")
        .mapInArrow(resolve, "block long, context long, holders array<long>, lengths array<tinyint>")
    )
    done = by_block.cogroup(solved.groupBy("block")).applyInArrow(
        cut, f"doc_id long, n_bytes long, n_removed long, n_spans long, removed array<long>, kept binary, carried {kind}"
    )
    return done if carry else done.drop("carried")


def run_repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what is left."""
    cut = remove_repeats(read_documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without the passages that earlier ones hold, and with their new lengths.

    Every row stays as one row, with a missing or repeated doc_id too; a null text becomes an empty one.
    """
    cut = remove_repeats(docs, whole_characters=True, carry=tuple(x for x in docs.columns if x not in ("text", "n_chars")))
    text = F.decode("kept", "UTF-8")
    new = {"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "int"))}
    return cut.select([new[x].alias(x) if x in new else F.col("carried").getField(x).alias(x) for x in docs.columns])
