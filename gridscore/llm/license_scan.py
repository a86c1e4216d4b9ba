"""Finds license notices in texts by voting on diagonals.

Every run of `GRAM` words of every text is joined with the places where
license notices hold the same run.  A match of text place p and notice place
q votes for the diagonal p - q, the place where the notice would begin.  A
copied notice gathers its votes on one diagonal; words left out or put in
move the rest to a neighbouring one, so neighbouring diagonals are merged.
A merged span counts if enough of the notice is there without much between.

Notices of related licenses differ in a word or two.  These telling words vote
by themselves, so edits beside them don't matter: a span counts only if it has
all telling words of its notice, and none that would make it another license.

Short phrases that name a license count wherever their words stand in a row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridscore.llm import text_scan
from gridscore.operators.joins import MAX_BROADCAST_ROWS, maybe_broadcast

GRAM = 3
# How far neighbouring diagonals of one notice may lie apart, in words.
MAX_DRIFT = 4
# The least part of a notice's grams that must be there, and how much longer
# than the notice its span may be.
MIN_COVERAGE = 0.6
# The same for notices with telling words, which say more than the words around them.
MIN_COVERAGE_TOLD = 0.4
MAX_STRETCH = 1.5


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    exact: bool = False  # a phrase, whose words must all stand in a row
    telling: str = ""  # terms of one or two words of the text that must be there, parted by commas
    foreign: str = ""  # terms that make it another license where they stand among the others


_CC = {"nc": "NonCommercial", "sa": "ShareAlike", "nd": "NoDerivatives"}

NOTICES = [
    Notice("mit", "under the mit license", exact=True),
    Notice("apache-2", "apache license version 2", exact=True),
    Notice("cc-by-nc", "cc by nc", exact=True),
    # Standard notices, as their licenses ask for them.
    Notice("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software"""),
    Notice("apache-2", """you may not use this file except in compliance with the License. You may obtain a
        copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    *[Notice(label, f"licensed under the GNU {kind} General Public License, version {version}",
             telling=f"{kind}, general, version {version[0]}", foreign=foreign)
      for label, kind, version, foreign in [
          ("gpl-3", "", "3", "lesser, library, affero"), ("gpl-2", "", "2", "lesser, library, affero"),
          ("lgpl-3", "Lesser", "3", "affero"), ("lgpl-2.1", "Lesser", "2.1", "affero"),
          ("agpl-3", "Affero", "3", "lesser, library")]],
    Notice("gpl", """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""", telling="general", foreign="lesser, library, affero"),
    Notice("bsd", """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met"""),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *[Notice("-".join(["cc-by", *parts]), f"licensed under a Creative Commons {'-'.join(['Attribution', *map(_CC.get, parts)])} "
             "4.0 International License", telling=", ".join(["attribution", *map(_CC.get, parts)]),
             foreign=", ".join(word for part, word in _CC.items() if part not in parts))
      for parts in ([], ["sa"], ["nc"], ["nd"], ["nc", "sa"], ["nc", "nd"])],
    Notice("unlicense", "This is free and unencumbered software released into the public domain"),
]

# Stands at the end of every text, and matches there, so that texts without any notice keep a row.
_END = 0


def _term_hashes(terms: str) -> list[int]:
    """Hashes of terms of one or two words, parted by commas."""
    found = []
    for term in filter(None, map(str.strip, terms.split(","))):
        words = text_scan.words(next(text_scan.pieces(pa.array([term]))), text_scan.ALPHANUMERIC, True).hashes
        found.append(int((words if len(words) == 1 else text_scan.runs_hashed(words, 2)).view(np.int64)[0]))
    return found


def _grams(texts: pa.Array, telling: list[int]) -> pa.Array:
    """Per text the places and hashes of its runs of GRAM words and of its telling terms, and _END."""
    telling = np.array(telling, np.int64)
    places, hashes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for piece in text_scan.pieces(texts):
        words = text_scan.words(piece, text_scan.ALPHANUMERIC, True)
        single, pairs = words.hashes.view(np.int64), text_scan.runs_hashed(words.hashes, 2).view(np.int64)
        runs, told = np.flatnonzero(words.whole_runs(GRAM)), np.flatnonzero(np.isin(single, telling))
        two = np.flatnonzero(words.whole_runs(2))
        two = two[np.isin(pairs[two], telling)]
        at = np.concatenate([runs, told, two])
        text = np.concatenate([words.text_of[at], np.arange(piece.rows)])
        grams = np.maximum(text_scan.runs_hashed(words.hashes, GRAM)[runs], 1).view(np.int64)
        order = np.argsort(text, kind="stable")
        places.append(np.concatenate([at - words.first[words.text_of[at]], words.counts])[order])
        hashes.append(np.concatenate([grams, single[told], pairs[two], np.full(piece.rows, _END)])[order])
        counts.append(np.bincount(text, minlength=piece.rows))
    votes = pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (places, hashes)], ["at", "gram"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(counts).cumsum(), pa.int32()), votes)


def _places(spark: SparkSession, notices: list[Notice]) -> DataFrame:
    """Every gram, telling and foreign word of every notice, and the gram of every text's end."""
    rows = [(_END, -1, 0, None, 1, True, 0, "gram")]
    for n, (notice, grams) in enumerate(zip(notices, _grams(pa.array([x.text for x in notices]), []).to_pylist())):
        grams = grams[:-1]
        if not grams:
            raise ValueError(f"a notice needs {GRAM} words: {notice.text}")
        telling = _term_hashes(notice.telling)
        where = {x["gram"]: x["at"] for x in _grams(pa.array([notice.text]), telling)[0].as_py()}
        told = [where[term] for term in telling]
        about = (n, notice.label, len(grams), notice.exact, len(set(told)))
        votes = [(x["gram"], x["at"], "gram") for x in grams] + [(word, at, "telling") for word, at in zip(telling, told)]
        # A foreign word would stand somewhere among the telling ones.
        votes += [(word, sum(told) // max(1, len(told)), "foreign") for word in _term_hashes(notice.foreign)]
        rows += [(gram, about[0], place, *about[1:], kind) for gram, place, kind in votes]
    table = spark.createDataFrame(rows, "gram long, notice int, place int, label string, size int, exact boolean, "
                                        "n_telling int, kind string")
    return maybe_broadcast(table, len(rows) <= MAX_BROADCAST_ROWS)


def notice_spans(documents: DataFrame, notices: list[Notice] | None = None) -> DataFrame:
    """The license notices in each (`doc_id`, `text`) row.

    One row per notice found: `row` (a number for the input row), `doc_id`,
    `label`, `exact`, the words `first` (where it begins) and `last`, and
    `coverage`, the part of it that is there.  One more row per input row has
    a null label, and its number of words as `first`.  Words are runs of
    letters, digits and characters beyond ASCII, with A-Z lower-cased.  Null
    texts count as empty; repeated rows are searched one by one.
    """
    notices = notices or NOTICES
    telling = sorted({word for notice in notices for word in _term_hashes(f"{notice.telling}, {notice.foreign}")})

    @F.arrow_udf("array<struct<at: bigint, gram: bigint>>")
    def grams(texts: pa.Array) -> pa.Array:
        return _grams(texts, telling)

    placed = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                              grams("text").alias("grams")).select("row", "doc_id", F.inline("grams"))
    votes = placed.join(_places(documents.sparkSession, notices), "gram").repartition("row")
    gram = F.col("kind") == "gram"
    diagonals = votes.withColumn("diagonal", F.col("at") - F.col("place")).groupBy(
        "row", "doc_id", "notice", "label", "size", "exact", "n_telling", "diagonal").agg(
        F.collect_set(F.when(gram, F.col("place"))).alias("places"),
        F.collect_set(F.when(F.col("kind") == "telling", F.col("place"))).alias("told"),
        F.bool_or(F.col("kind") == "foreign").alias("foreign"),
        F.min(F.when(gram, F.col("at"))).alias("first"), F.max(F.when(gram, F.col("at"))).alias("last"))
    order = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(
        (F.col("diagonal") - F.lag("diagonal").over(order)) > MAX_DRIFT, F.lit(True))
    spans = diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order)).groupBy(
        "row", "doc_id", "notice", "label", "size", "exact", "n_telling", "span").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("size")).alias("coverage"),
        F.size(F.array_distinct(F.flatten(F.collect_list("told")))).alias("told"), F.bool_or("foreign").alias("foreign"),
        F.min("first").alias("first"), (F.max("last") + GRAM - 1).alias("last"))
    long_enough = F.when(F.col("exact"), F.lit(1.0)).when(
        F.col("n_telling") > 0, F.lit(MIN_COVERAGE_TOLD)).otherwise(F.lit(MIN_COVERAGE))
    length = F.col("last") - F.col("first") + 1
    return spans.where("told = n_telling AND NOT foreign").where((F.col("coverage") >= long_enough) & (
        length <= MAX_STRETCH * (F.col("size") + GRAM - 1))).select(
        "row", "doc_id", "label", "exact", "first", "last", "coverage")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the places of license phrases, and the labels of
    phrases alone and of all notices.  The score is the best coverage found."""
    spans = notice_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    phrase = F.col("exact") & F.col("label").isNotNull()
    labels = lambda of: F.array_join(F.array_sort(F.collect_set(of)), ",")
    return spans.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("label").isNull(), F.col("first"))).cast("long").alias("n_words"),
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("first"))).cast("long").alias("last_word"),
        labels(F.when(phrase, F.col("label"))).alias("base_labels"),
        labels("label").alias("labels"),
        F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("coverage"))), F.lit(0.0)).alias("score")
    ).drop("row")
