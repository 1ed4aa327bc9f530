"""Finds license notices in texts with DataFrame functions only.

Texts and templates become words (letters and digits, lower case) and hashed shingles of five
words.  Overlapping windows of shingles slide over a text, and each has a MinHash
signature of ``BANDS`` bands of one row.  A template is indexed at every window it has, so a
window inside an exact copy equals an indexed one and always meets it; where edits leave a
window two thirds of its shingles, four bands still meet with a probability of 98.8 %, and a
notice has several windows.  Templates too short to hold a whole long window of any text use windows of one shingle.
Templates that a window retrieves are verified: the part of the text around the window must
contain at least ``least`` of the template's shingles.  A template of fewer than five words is
one shingle of its whole length, and is found where a text has just these words in a row.

Null texts and texts without words have no notice.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.common import read_table

SHINGLE = 5
LONG = 8
# Exclusive-or with a fixed number reorders the hashes; each number gives one band.
MASKS = (0x0, 0x5BD1E9955BD1E995, 0x2545F4914F6CDD1D, 0x6C62272E07BB0142)
BANDS = len(MASKS)

# Notices as they stand in texts, by license identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("All-Rights-Reserved", "All rights reserved."),
)


def _computed(df: DataFrame, name: str, column: Column) -> DataFrame:
    """``df`` with a column that is computed once for each row.

    A plain column would be put into later filters and lambdas and be computed for each of
    their elements; the output of ``explode`` is not.
    """
    return df.select("*", F.explode(F.array(column)).alias(name))


def _shingled(df: DataFrame, lengths: list[int]) -> DataFrame:
    """``df`` with ``hashes<n>``, the hashed runs of n words of its ``text`` in order, for each n of ``lengths``."""
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    df, w = _computed(df, "words", words).drop("text"), F.col("words")
    for length in lengths:
        n = F.size("words") - length
        places = F.when(n >= 0, F.sequence(F.lit(0), n)).otherwise(F.array().cast("array<int>"))
        df = _computed(df, f"hashes{length}", F.transform(places, lambda i: F.xxhash64(*(w[i + k] for k in range(length)))))
    return df.drop("words")


def _bands(starts: Column) -> Column:
    """The bands of the long windows at ``starts``, each as the hash of the shingle that is smallest in it."""
    def one(start: Column) -> Column:
        # Single elements: a slice would copy the whole array for each window.
        window = [F.get("hashes", start + k) for k in range(LONG)]
        return F.array(*(F.least(*(h.bitwiseXOR(F.lit(m)) for h in window)).bitwiseXOR(F.lit(m)) for m in MASKS))
    return F.transform(starts, lambda s: F.struct(s.alias("start"), one(s).alias("keys")))


def license_templates(spark: SparkSession, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """``license``, ``template`` (its number), ``length`` (words in a shingle), ``hashes`` and the indexed ``keys`` of each template."""
    rows = spark.createDataFrame([(k, i, t) for i, (k, t) in enumerate(templates)], "license string, template int, text string")
    size = F.size("hashes")
    long = F.flatten(F.transform(_bands(F.sequence(F.lit(0), size - LONG)), lambda w: w["keys"]))
    lengths = list(range(SHINGLE, 0, -1))
    longest = F.coalesce(*(F.when(F.size(f"hashes{n}") > 0, F.struct(F.lit(n).alias("length"), F.col(f"hashes{n}").alias("hashes")))
                           for n in lengths))
    return (_shingled(rows, lengths).select("license", "template", longest.alias("shingles")).where("shingles is not null")
            .select("license", "template", "shingles.*")
            .withColumn("keys", F.array_distinct(F.when(size >= LONG + LONG // 2, long).otherwise(F.col("hashes")))))


def find_licenses(docs: DataFrame, templates: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``license``, ``containment`` (the best) and ``first_word`` of each notice kind in each document."""
    size = F.size("hashes")
    chosen = templates.select("length", "keys").collect()  # a fixed list of templates
    known = F.lit([k for r in chosen for k in r["keys"]])
    short = sorted({r["length"] for r in chosen} - {SHINGLE})
    # Every second window of a text overlaps its neighbours by half; a short rest still gets one.
    starts = F.when(size > 0, F.sequence(F.lit(0), F.greatest(size - LONG // 2, F.lit(0)), F.lit(LONG // 2))).otherwise(
        F.array().cast("array<int>"))
    def meets(keys: Column) -> Column:
        return F.arrays_overlap(keys, known)

    def single(hashes: str) -> Column:
        return F.transform(hashes, lambda h, i: F.struct(i.alias("start"), F.array(h).alias("keys")))

    runs = ["hashes", *(f"hashes{n}" for n in short)]
    texts = _shingled(docs.select("doc_id", "text"), [SHINGLE, *short]).withColumnRenamed(f"hashes{SHINGLE}", "hashes")
    found = (_computed(texts, "windows", _bands(starts))
             .where(reduce(or_, map(meets, map(F.col, runs)), meets(F.flatten(F.transform("windows", lambda w: w["keys"])))))
             .select("doc_id", "hashes", F.explode(F.filter(F.concat(*map(single, runs), "windows"), lambda w: meets(w["keys"]))).alias("w"))
             .select("doc_id", "hashes", "w.start", F.explode("w.keys").alias("key")))
    index = templates.select("license", "length", F.array_distinct("hashes").alias("wanted"), F.explode("keys").alias("key"))
    reach = F.size("wanted")
    part = F.slice("hashes", F.greatest(F.col("start") - reach, F.lit(0)) + 1, 2 * reach + LONG)
    share = F.when(F.col("length") < SHINGLE, 1.0).otherwise(F.size(F.array_intersect("wanted", part)) / reach)
    return (found.join(F.broadcast(index), "key")  # as small as the fixed list of templates
            .select("doc_id", "license", "start", share.alias("containment"))
            .where(F.col("containment") >= least).groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), F.min("start").alias("first_word")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document."""
    return find_licenses(read_table(spark, data_dir, "documents"), license_templates(spark))
