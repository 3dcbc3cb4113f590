"""License scans: MinHash bands over text windows retrieve templates, shingle containment verifies them."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm.common import read_table
from starhouse.llm.order_minhash import let

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
WINDOW = 16
BANDS = 6
WHOLE_TEXT = 0.95
KEY_WINDOWS = 16

# License notices to look for: a name and the words that give it. "BSD" is wording that all BSD licenses share.
NOTICES = [
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the "
                   "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
                   "either express or implied."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("CC-BY-NC-4.0", "under CC BY-NC 4.0"),
    ("GPL-3.0", "under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                "the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("MPL-2.0", "under the Mozilla Public License 2.0"),
    ("MPL-2.0", "under the Mozilla Public License, version 2.0"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission"),
    *[("MIT", f"{verb} under the MIT License") for verb in ("Licensed", "Distributed", "Available", "Published")],
    *[("ISC", f"{verb} under the ISC License") for verb in ("Licensed", "Released", "Distributed", "Available", "Published")],
    *[(f"BSD-{n}-Clause", f"under the {name} License") for n in (2, 3) for name in (f"BSD {n}-Clause", f"{n}-Clause BSD")],
    *[(f"CC-{kind}-4.0", f"under CC {kind} 4.0") for kind in ("BY", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND")],
    *[(f"CC-{kind}-4.0", f"Creative Commons Attribution{name} 4.0 International") for kind, name in (
        ("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-ND", "-NoDerivatives"), ("BY-NC", "-NonCommercial"),
        ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives"))],
    ("GPL-3.0", "under the GNU General Public License v3"),
    *[(name, f"under the GNU {kind}General Public License{version}") for name, kind, number in (
        ("GPL-2.0", "", "2"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))
      for version in (f", version {number}", f" v{number}")],
    *[(name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
             f"{kind}General Public License as published by the Free Software Foundation, either version {number} of "
             "the License, or (at your option) any later version.") for name, work, kind, number in (
        ("GPL-2.0", "program", "", "2"), ("LGPL-2.1", "library", "Lesser ", "2.1"),
        ("LGPL-3.0", "library", "Lesser ", "3"), ("AGPL-3.0", "program", "Affero ", "3"))],
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
]


def license_texts() -> list[tuple[str, str]]:
    """Name and full text of the licenses in the folder ``license_texts``."""
    return [(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def shingles(text: Column) -> Column:
    """Hashes of every run of five words (letters and digits, lower case); a shorter text is one shingle."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def runs(w: Column) -> Column:
        last = F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))
        following = lambda i: [F.get(w, i + n) for n in range(SHINGLE_WORDS)]
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*following(i)))

    return let(words, runs)


def band_keys(hashes: Column) -> Column:
    """MinHash keys of overlapping windows over a text's shingles.

    Long notices are met by windows of 16 shingles that overlap by half. Each window has one
    key for each of 6 orders of the hashes. A notice of 16 shingles or more shares at least
    half of its shingles with some window, or the other way round, so one band at least
    agrees with a probability of 1 - 0.5 ** 6 for one window, and over 0.99 for the two or
    more windows that meet it. Shorter notices would drown in such windows; they are met by
    windows of one shingle, whose smallest hash is that shingle, so the keys agree for sure.
    """
    def keys(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(h) - WINDOW // 2, F.lit(1)), F.lit(WINDOW // 2))
        return F.concat(h, F.flatten(F.transform(starts, lambda start: let(F.slice(h, start, WINDOW), least))))

    def smallest(window: Column, order: int) -> Column:
        return F.array_min(F.transform(window, lambda x: x.bitwiseXOR(order)))

    def least(window: Column) -> Column:
        return F.array(*[smallest(window, order) for order in _orders()])

    return let(hashes, keys)


def _orders() -> list[int]:
    """Masks that put the 64-bit hashes in different orders; each has its own three highest bits."""
    masks = [n << 61 | (n + 1) * 0x1F83D9ABFB41BD6B % 2**61 for n in range(BANDS)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def notice_table(spark: SparkSession, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``notice`` (a number), ``license``, ``shingles`` and ``keys`` of each template.

    A text that holds a long template holds nearly all of its windows, so the keys of
    ``KEY_WINDOWS`` evenly spread ones are enough to meet it.
    """
    rows = [(n, name, text) for n, (name, text) in enumerate(notices)]
    table = spark.createDataFrame(rows, "notice int, license string, text string")
    windows = F.slice(band_keys(F.col("shingles")), F.size("shingles") + 1, 1 << 20)
    spread = let(windows, lambda k: F.filter(k, lambda _, i: F.floor(i / BANDS) % F.ceil(
        F.size(k) / (BANDS * KEY_WINDOWS)) == 0))
    return table.select("notice", "license", F.array_distinct(shingles(F.col("text"))).alias("shingles")).withColumn(
        "keys", F.array_distinct(F.when(F.size("shingles") < WINDOW, F.col("shingles")).otherwise(spread)))


def shared_with_others(known: list[dict]) -> list[dict[int, float]]:
    """For each template the share of it that each template of another license holds, by that one's number.

    The GNU notices differ in a word or two, and the two-clause BSD text is nearly all of the
    three-clause one. A family's common wording, such as "BSD", belongs to all its licenses.
    """
    held = [set(r["shingles"]) for r in known]
    return [{o["notice"]: len(own & other) / len(own) for o, other in zip(known, held, strict=True)
             if own & other and not o["license"].startswith(r["license"])}
            for r, own in zip(known, held, strict=True)]


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, id_col: str = "doc_id",
                  text_col: str = "text", containment: float = CONTAINMENT,
                  texts: list[tuple[str, str]] = ()) -> DataFrame:
    """One row per document and notice found in it: the id, ``license``, ``notice`` and ``containment``.

    A notice is found if the text holds at least ``containment`` of its five-word shingles,
    unless a notice of another license is there more fully and explains them all. If a changed
    word leaves two licenses equally likely, both are reported. ``texts`` are full license
    texts, numbered after the notices; of them ``WHOLE_TEXT`` must be there.
    ``notices`` is a list that the caller writes, so its keys fit into the plan: a text keeps
    the keys that some notice has, and only texts with such keys go on to be verified. Only
    the notices found are shuffled, to compare those of one text. Null and empty texts have no license; repeated rows are each reported.
    """
    known = [r.asDict() for r in notice_table(docs.sparkSession, [*notices, *texts]).collect()]
    keys = sorted({k for r in known for k in r["keys"]})

    def candidate(h: Column) -> Column:
        return let(F.filter(band_keys(h), lambda k: k.isin(keys)), lambda hits: F.when(
            F.size(hits) > 0, F.array(F.struct(h.alias("found"), hits.alias("hits")))))

    # As a generated row, each text's hashes are worked out once and only go on if there is a hit.
    hit = docs.select(F.col(id_col), F.monotonically_increasing_id().alias("text_row"),
                      F.inline(let(shingles(F.col(text_col)), candidate)))
    templates = docs.sparkSession.createDataFrame(
        [(r["notice"], r["license"], r["shingles"], r["keys"], containment if r["notice"] < len(notices) else WHOLE_TEXT, other)
         for r, other in zip(known, shared_with_others(known), strict=True)],
        "notice int, license string, shingles array<long>, keys array<long>, least double, others map<int, double>")
    met = hit.join(F.broadcast(templates), F.arrays_overlap("hits", "keys"))
    share = F.size(F.array_intersect("shingles", "found")) / F.size("shingles")
    held = met.select(id_col, "text_row", "license", "notice", "others", "least", share.alias("containment")).where(
        "containment >= least")
    beside = F.collect_list(F.struct("notice", "containment")).over(Window.partitionBy("text_row"))
    explained = F.exists("beside", lambda o: (o["containment"] > F.col("containment")) & (
        F.col("containment") <= F.coalesce(F.try_element_at("others", o["notice"]), F.lit(0.0))))
    return held.withColumn("beside", beside).where(~explained).select(id_col, "license", "notice", "containment")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices and full license texts in every document."""
    return find_licenses(read_table(spark, folder, "documents"), texts=license_texts())
