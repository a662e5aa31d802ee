"""Licence notices in texts, found by diagonal voting.

Every run of three words in a text joins the places where the same run stands in a licence template. A
place in the text less the place in the template is a diagonal; a notice gathers many votes on one. Words
that were put in or left out shift the rest of a notice to a diagonal nearby, so neighbouring diagonals
are merged. A merged span counts as a notice when the template's words cover enough of it.

Everything runs as column expressions on the JVM, and only rows that hit a template are shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus

#: Words of a run.
RUN = 3
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """A notice of at least three words that stands for ``label``.

    ``similarity`` is the least share of words that a span and the notice must have in common; at 1 the
    notice must stand word for word.
    """

    label: str
    text: str
    similarity: float = 1.0


#: Phrases that name a licence.
PHRASES = (Template("mit", "under the mit license"), Template("apache-2", "apache license version 2"), Template("cc-by-nc", "cc by nc"))

#: Further phrases, and the openings of common licence texts.
NOTICES = (
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("mpl-2", "mozilla public license v 2 0"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files, to deal in the software without restriction", 0.8),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at", 0.8),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                    "that the following conditions are met", 0.8),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                    "hereby granted", 0.8),
)


def words(text: Column) -> Column:
    """Runs of digits, letters and anything beyond ASCII, with A-Z lower-cased; null has none."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _GAP), "")


def word_count(text: Column) -> Column:
    """The number of :func:`words`."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(_WORD)), F.lit(0)).cast("long")


def _runs(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep``, and ``at`` and ``run`` for every three neighbouring words of the column ``words``."""
    shifted = F.arrays_zip("words", *[F.slice("words", F.lit(1 + i), F.size("words")) for i in range(1, RUN)])
    return rows.select(*keep, F.posexplode(shifted).alias("at", "run")).filter(F.col("run")[str(RUN - 1)].isNotNull())


def license_spans(docs: DataFrame, templates: Sequence[Template], id_col: str = "doc_id", text_col: str = "text",
                  drift: int = 5) -> DataFrame:
    """Every notice in ``docs``: ``id``, ``text_hash``, ``template`` (its place in the list), ``label``, ``start``, ``length``, ``similarity``.

    ``start`` and ``length`` count words, from 0. Diagonals up to ``drift`` words apart are merged, save for
    notices that must stand word for word. Rows that repeat both id and text share their spans; ``text_hash`` tells apart
    texts under one id. Null, empty and wordless texts have no spans, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, label string, text string, similarity double")
    listed = listed.withColumn("words", words(F.col("text"))).withColumn("size", F.size("words"))
    places = _runs(listed, ["template", "label", "similarity", "size"]).withColumn("key", F.xxhash64("run"))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), words(F.col(text_col)).alias("words"))
    runs = _runs(texts, ["id", "text_hash"]).withColumn("key", F.xxhash64("run"))
    # as many rows as the templates have words
    hits = runs.alias("r").join(F.broadcast(places.alias("p")), (F.col("r.key") == F.col("p.key")) & (F.col("r.run") == F.col("p.run")))
    notice = ["id", "text_hash", "template", "label", "similarity", "size"]
    diagonals = (hits.select(*notice, (F.col("r.at") - F.col("p.at")).alias("diagonal"), F.col("p.at").alias("in_template"))
                 .groupBy(*notice, "diagonal").agg(F.collect_set("in_template").alias("votes")))
    order = Window.partitionBy("id", "text_hash", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("similarity") < 1, drift).otherwise(0)
    merged = (diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.coalesce(F.sum("apart").over(order), F.lit(0)))
              .groupBy(*notice, "span").agg(
                  F.array_distinct(F.flatten(F.collect_list("votes"))).alias("votes"),
                  F.min(F.col("diagonal") + F.array_min("votes")).alias("start"),
                  F.max(F.col("diagonal") + F.array_max("votes") + RUN).alias("end")))
    covered = F.size(F.array_distinct(F.flatten(F.transform("votes", lambda at: F.sequence(at, at + (RUN - 1))))))
    length = F.col("end") - F.col("start")
    found = merged.withColumns({"length": length, "shared": covered / F.greatest("size", length)})
    return found.filter("shared >= similarity").select("id", "text_hash", "template", "label", F.col("start").cast("long").alias("start"),
                                                       F.col("length").cast("long").alias("length"), F.col("shared").alias("similarity"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document names or quotes, with the places of the phrases that name one.

    ``score`` is the similarity of the document's best notice, 0 without any.
    """
    docs = read_corpus(spark, tables, "documents")
    phrase = F.col("template") < len(PHRASES)
    labels = lambda label: F.array_join(F.sort_array(F.collect_set(label)), ",")
    found = license_spans(docs, PHRASES + NOTICES).groupBy("id", "text_hash").agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"), labels(F.when(phrase, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"), F.max("similarity").alias("score"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("hash"), word_count(F.col("text")).alias("n_words"))
    return (rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")), "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))
