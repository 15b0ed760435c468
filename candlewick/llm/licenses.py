"""Licence notices in texts, found with DataFrame functions alone.

Texts and notices are sequences of hashed word pairs. The smallest hashes of a
notice are its MinHash values, and each is a band of its own. A part of a text
can share such a value only if it holds the pair itself, so the pairs of a text
are looked up among the bands, without minima for every window of every length.
A notice has one band more than it may lack pairs: whatever the edits, a notice
with the required containment keeps at least one band and is found with
certainty. The share of its word pairs around that place then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Usual notices of common licences.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "GPL": "This work is licensed under the GNU General Public License, version 3",
    "GPL program": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC": "Licensed under CC BY-NC 4.0",
    "All rights reserved": "All rights reserved.",
}


def word_pairs(text: Column) -> Column:
    """Hashes of adjacent words, in order; words are runs of letters and digits without regard to case."""
    words = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))


def notice_bands(spark: SparkSession, notices: dict[str, str], containment: float) -> DataFrame:
    """``band``, ``license``, ``notice_pairs`` (all word pairs) and ``offset`` (of the band's pair, from 1) for every band of every notice."""
    rows = spark.createDataFrame(list(notices.items()), "license string, notice string")
    # Signs around a notice are no words. The last hash has no second word and is no pair.
    rows = rows.select("license", word_pairs(F.regexp_replace("notice", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")).alias("all"))
    rows = rows.select("license", F.slice("all", F.lit(1), F.size("all") - 1).alias("notice_pairs")).where(F.size("notice_pairs") > 0)
    distinct = F.array_distinct("notice_pairs")
    # As many as there are numbers of shared pairs that suffice: one more than may be missing.
    n_bands = F.size(F.filter(F.sequence(F.lit(1), F.size(distinct)), lambda n: n / F.size(distinct) >= containment))
    return (rows.select("license", "notice_pairs", F.explode(F.slice(F.array_sort(distinct), F.lit(1), n_bands)).alias("band"))
            .withColumn("offset", F.array_position("notice_pairs", F.col("band"))))


def license_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, containment: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Notices in every text.

    Returns one row for each text and licence found: ``doc_id``, ``license``,
    ``containment`` (largest share of the notice's distinct word pairs in one
    place) and ``first_word`` (number of the word, from 1, at which it first
    begins; words put into or left out of a notice can shift it). Texts without
    a notice, null and empty ones give no row; rows with equal ids are reported
    together. A place reaches over twice the words of the longest notice to both
    sides. Notices need at least two words.
    """
    bands = notice_bands(docs.sparkSession, notices, containment)
    # Both the values looked up and the table follow the list of notices, not the texts.
    known = bands.collect()
    reach = 2 * max((len(r.notice_pairs) + 1 for r in known), default=0)
    values = sorted({r.band for r in known})

    pairs = docs.select(F.col(id_col).alias("doc_id"), word_pairs(F.col(text_col)).alias("pairs"))
    starts = F.filter(F.sequence(F.lit(1), F.size("pairs")), lambda i: F.get("pairs", i - 1).isin(values))
    around = F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.get("pairs", i - 1).alias("band"), F.slice(F.col("pairs"), F.greatest(F.lit(1), i - reach), F.lit(2 * reach + 1)).alias("near")))
    places = pairs.select("doc_id", F.explode(around).alias("place")).select("doc_id", "place.*")
    share = F.size(F.array_intersect("notice_pairs", "near")) / F.size(F.array_distinct("notice_pairs"))
    first = F.greatest(F.lit(1), F.col("start") - F.col("offset") + 1).cast("int")
    return (places.join(F.broadcast(bands), "band").withColumn("containment", share).where(F.col("containment") >= containment)
            .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min(first).alias("first_word")))
