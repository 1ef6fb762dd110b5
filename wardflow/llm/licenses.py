"""Detection of licence notices and licence texts, with Spark's built-in functions alone."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.texts import read_documents

#: Names of licences that stand behind "licensed under the" and the like.
NAMES = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("MIT", "MIT License"),
    ("BSD", "BSD License"),
    ("BSD", "2-Clause BSD License"),
    ("BSD", "3-Clause BSD License"),
    ("BSD", "BSD 2-Clause License"),
    ("BSD", "BSD 3-Clause License"),
    ("ISC", "ISC License"),
    ("Zlib", "zlib License"),
    ("BSL-1.0", "Boost Software License"),
    ("Artistic", "Artistic License"),
    ("GPL", "GNU General Public License"),
    ("GPL", "GNU GPL"),
    ("LGPL", "GNU Lesser General Public License"),
    ("LGPL", "GNU Library General Public License"),
    ("LGPL", "GNU LGPL"),
    ("AGPL", "GNU Affero General Public License"),
    ("AGPL", "GNU AGPL"),
    ("GFDL", "GNU Free Documentation License"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("EPL", "Eclipse Public License"),
)
VERBS = ("licensed under the", "released under the", "distributed under the", "available under the", "under the terms of the")

#: Creative Commons licences by their short and long names.
COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-ND", "Attribution-NoDerivs"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
)
VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: Wording that common public licences use to name themselves in a text.
NOTICES = (
    *((license, f"{verb} {name}") for license, name in NAMES for verb in VERBS),
    *((f"CC-{short}", f"{before}CC {short} {version}") for short, _ in COMMONS for version in VERSIONS for before in ("", "Licensed under ")),
    *(
        (f"CC-{short}", f"{before}Creative Commons {name} {version}")
        for short, name in COMMONS for version in VERSIONS for before in ("", "licensed under a ")
    ),
    *((f"CC-{short}", f"Creative Commons {name} License") for short, name in COMMONS),
    *((f"CC-{short}", f"creativecommons.org/licenses/{short}/{version}") for short, _ in COMMONS for version in VERSIONS),
    ("CC0", "CC0 1.0 Universal"),
    ("CC0", "creativecommons.org/publicdomain/zero/1.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSL-1.0", "Boost Software License - Version 1.0"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL", "provided under the terms of this Eclipse Public License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("All-Rights-Reserved", "All rights reserved"),
)

#: Words of a shingle. A notice with fewer words is one shingle of its own length.
WORDS = 5

#: Sizes of the overlapping windows, in shingles, and the step between their starts.
WINDOWS = ((1, 1), (8, 4))

#: Notices of so many shingles are whole licence texts: what they mention is part of their own wording.
WHOLE_TEXT = 60

#: Up to so many notices go to every executor; more are joined by a shuffle.
BROADCAST_NOTICES = 10_000


def license_templates() -> list[tuple[str, str]]:
    """All notices and the terms of common licences: license, text. A file is named by its licence and version."""
    texts = sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda x: x.name)
    return [*NOTICES, *((x.name.removesuffix(".txt").split("_")[0], x.read_text("utf-8")) for x in texts)]


def with_runs(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """Replace ``text`` by ``runs``, a struct with the hashes of every run of n words in order as ``of_n``.

    The hashes are null for a text with fewer words. Each value passes through a generator of one row: Spark would
    else put the expression that makes it wherever it is read, and split a text again for every run of words.
    """
    split = F.array_remove(F.split(F.lower("text"), r"[^a-z0-9\x{80}-\x{10FFFF}]+"), "")

    def runs(words: int) -> Column:
        last = F.size("words") - words
        hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get("words", i + n) for n in range(words))))
        return F.when(last >= 0, hashes).alias(f"of_{words}")

    kept = [x for x in rows.columns if x != "text"]
    cut = rows.select(*kept, F.explode_outer(F.array(split)).alias("words"))
    return cut.select(*kept, F.explode(F.array(F.struct(*map(runs, lengths)))).alias("runs"))


def window_keys(shingles: str, size: int, step: int) -> Column:
    """A MinHash band of two rows for each window of ``size`` shingles: its least and its greatest hash.

    For windows of one shingle both are the shingle's own hash, which then is the band.
    """
    if size == 1:
        return F.col(shingles)
    starts = F.sequence(F.lit(1), F.greatest(F.size(shingles), F.lit(1)), F.lit(step))
    window = lambda at: F.slice(shingles, at, size)
    return F.transform(starts, lambda at: F.xxhash64(F.lit(size), F.array_min(window(at)), F.array_max(window(at))))


def file_notices(notices: DataFrame, containment: float) -> DataFrame:
    """The shingles of each notice, and the size of the windows that a text with ``containment`` of them must share.

    A changed place costs at least WORDS - 1 shingles, which bounds the number of unbroken runs that the
    rest falls into, and so the length of the longest one from below.
    """
    runs = with_runs(notices.select("license", "text"), list(range(1, WORDS + 1)))
    lengths = [F.when(F.col(f"runs.of_{n}").isNotNull(), n) for n in range(WORDS, 0, -1)]
    filed = runs.select(
        "license",
        F.coalesce(*(f"runs.of_{n}" for n in range(WORDS, 0, -1))).alias("notice"),
        F.coalesce(*lengths).alias("words"),
    ).where("notice is not null")
    size = F.size("notice")
    longest = F.ceil(size * containment / (F.floor(size * (1 - containment) / (WORDS - 1) + 1e-9) + 1) - 1e-9)
    fitting = F.lit(WINDOWS[0][0])
    for width, step in WINDOWS[1:]:
        fitting = F.when(longest >= width + step - 1, width).otherwise(fitting)
    return filed.withColumn("width", fitting).withColumn("number", F.xxhash64("license", "notice"))


def scan_notices(docs: DataFrame, notices: DataFrame, containment: float = 0.8) -> DataFrame:
    """Find the notices whose five-word shingles a text holds in one place: doc_id, license, containment, first_word.

    ``notices`` has license and text, from a few words to a whole licence. MinHash bands over overlapping windows
    retrieve candidates, and the share of the notice's shingles around the window decides. A text that holds
    ``containment`` of a notice has an unbroken run of its shingles. Each notice is filed under all its windows of a size
    that fits into the shortest such run at any step, so one window of the text equals one of the notice, and equal
    windows always share their band. Only the first window of a run is verified. A notice of fewer than five words is
    found where all its words follow one another.

    Licences share wording and mention one another: what lies within a whole licence text is left out if it is
    another licence's and has fewer shingles in common with the text.

    There is one row for each document and license, with the best containment and its place.
    """
    filed = file_notices(notices, containment).dropDuplicates(["number"])
    kinds = {(x.words, x.width) for x in filed.select("words", "width").distinct().collect()}
    steps = dict(WINDOWS)
    before = F.lit(0)
    for width, step in WINDOWS:
        before = F.when(F.col("width") == width, step).otherwise(before)
    keys = F.when(F.col("width") == WINDOWS[0][0], window_keys("notice", WINDOWS[0][0], 1))
    for width, _ in WINDOWS[1:]:
        keys = keys.when(F.col("width") == width, window_keys("notice", width, 1))
    placed_keys = filed.select("number", "words", "width", "notice", before.alias("step"), F.posexplode(keys).alias("within", "key"))
    own = F.slice("notice", F.col("within") + 1, F.col("width"))
    ahead = F.when(F.col("within") >= F.col("step"), F.slice("notice", F.greatest(F.col("within") - F.col("step"), F.lit(0)) + 1, F.col("step")))
    placed_keys = placed_keys.where(F.col("within") + F.col("width") <= F.size("notice")).select(
        "number", "words", "width", "step", "within", "key", own.alias("own"), ahead.alias("ahead")
    )
    wholes = filed.select("number", "license", "notice")
    if notices.count() <= BROADCAST_NOTICES:
        placed_keys, wholes = F.broadcast(placed_keys), F.broadcast(wholes)

    lengths = sorted({WORDS, *(words for words, _ in kinds)})
    runs = with_runs(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), lengths)
    texts = runs.select("doc_id", "row", "runs", F.col(f"runs.of_{WORDS}").alias("shingles"))

    def placed(keys: Column, step: int) -> Column:
        places = F.transform(keys, lambda key, i: F.struct(key.alias("key"), (i * step).alias("at")))
        return F.coalesce(places, F.array().cast("array<struct<key:bigint,at:int>>"))

    windows = [placed(window_keys("shingles", width, steps[width]), steps[width]) for width in sorted({w for n, w in kinds if n == WORDS})]
    windows += [placed(F.col(f"runs.of_{n}"), 1) for n in lengths if n < WORDS]
    texts = texts.select("doc_id", "row", "shingles", F.explode(F.array(F.concat(*windows))).alias("windows"))
    hits = texts.select("doc_id", "row", "shingles", F.inline("windows")).join(placed_keys, "key")
    equal = F.slice("shingles", F.col("at") + 1, F.col("width")) == F.col("own")
    leading = F.slice("shingles", F.greatest(F.col("at") - F.col("step"), F.lit(0)) + 1, F.col("step"))
    goes_on = F.coalesce((F.col("at") >= F.col("step")) & (leading == F.col("ahead")), F.lit(False))
    hits = hits.where((F.col("words") < WORDS) | (equal & ~goes_on)).join(wholes, "number")

    size, start = F.size("notice"), F.col("at") - F.col("within")
    around = F.slice("shingles", F.greatest(start - F.floor(size / 2).cast("int"), F.lit(0)) + 1, 2 * size + F.col("width"))
    share = F.size(F.array_intersect(around, "notice")) / F.size(F.array_distinct("notice"))
    found = hits.select(
        "doc_id", "row", "license", size.alias("size"), F.greatest(start, F.lit(0)).alias("first_word"),
        F.when(F.col("words") < WORDS, 1.0).otherwise(share).alias("containment"),
        F.when(F.col("within") < F.col("step"), 0).otherwise(F.col("within")).alias("skipped"),
    ).where(F.col("containment") >= containment)

    def covered(x: Column) -> Column:
        middle = x["first_word"] + x["size"] / 2
        inside = lambda y: (y["first_word"] <= middle) & (middle <= y["first_word"] + y["size"])
        more = lambda y: y["size"] * y["containment"] > x["size"] * x["containment"]
        return F.exists("wholes", lambda y: (y["license"] != x["license"]) & inside(y) & more(y))

    one = F.struct("license", "containment", "first_word", "size", "skipped")
    by_text = found.groupBy("row", "doc_id").agg(
        F.collect_set(one).alias("found"), F.collect_set(F.when(F.col("size") >= WHOLE_TEXT, one)).alias("wholes")
    )
    best = F.struct(-F.col("containment"), "skipped", "first_word")
    return (
        by_text.select("doc_id", F.inline(F.filter("found", lambda x: ~covered(x))))
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min_by("first_word", best).alias("first_word"))
    )


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or holds."""
    return scan_notices(read_documents(spark, tables_dir), spark.createDataFrame(license_templates(), "license string, text string"))
