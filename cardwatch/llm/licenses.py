"""License texts and phrases in documents, found by diagonal voting.

All rolling word k-grams of a document are joined to the positions that they have in the templates. A
match at word ``p`` of the document and ``t`` of a template votes for the diagonal ``p - t``: the place
where the template would begin. Words inserted or left out move the rest of a license to a neighbouring
diagonal, so those near each other are merged, and the span counts if enough of the template's k-grams
voted for it. A short phrase or the name of a license needs all of its k-grams on one diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.words import ALPHANUMERIC, find_words, flat_texts, rolling_hashes, text_slices

#: Words in a k-gram, for phrases and names and for license texts.
PHRASE_GRAM, TEXT_GRAM = 2, 5
#: Diagonals of a license text that are merged lie at most so many words apart.
DRIFT = 4
#: Share of a license text's k-grams that must be found; a changed word leaves five of them out.
MIN_COVERAGE = 0.6

#: Phrases that name a license by themselves.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
#: Names of licenses as notices and titles have them; a version is part of the name.
NAMES = (
    ("agpl-3.0", "gnu affero general public license version 3"),
    ("agpl-3.0", "gnu affero general public license as published by the free software foundation either version 3"),
    ("apache-2.0", "apache license version 2 0"),
    ("apache-2.0", "apache license 2 0"),
    ("apache-2.0", "apache 2 0 license"),
    ("bsd", "bsd license"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-nd", "creative commons attribution noderivatives"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("epl-2.0", "eclipse public license version 2 0"),
    ("epl-2.0", "eclipse public license v 2 0"),
    ("gpl-2.0", "gnu general public license version 2"),
    ("gpl-2.0", "gnu general public license v2"),
    ("gpl-2.0", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3.0", "gnu general public license version 3"),
    ("gpl-3.0", "gnu general public license v3"),
    ("gpl-3.0", "gnu general public license as published by the free software foundation either version 3"),
    ("isc", "isc license"),
    ("lgpl", "gnu lesser general public license"),
    ("lgpl", "gnu library general public license"),
    ("mit", "mit license"),
    ("mpl-2.0", "mozilla public license version 2 0"),
    ("mpl-2.0", "mozilla public license v 2 0"),
    ("mpl-2.0", "mozilla public license 2 0"),
)
#: Notices and clauses of common licenses. A label with a version needs the text's last k-gram, which has the version.
LICENSE_TEXTS = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
)
_VERSIONED = r"-[\d.]+$"
#: Ends the k-grams of every document and matches every time, so that each document stays in the result.
_END = 0


class Template(NamedTuple):
    label: str
    text: str
    phrase: bool
    name: bool = False

    @property
    def whole(self) -> bool:
        """Whether all of its k-grams, which are short, must be found."""
        return self.phrase or self.name


def default_templates() -> list[Template]:
    return [Template(*x, True) for x in PHRASES] + [Template(*x, False, True) for x in NAMES] + [Template(*x, False) for x in LICENSE_TEXTS]


def _grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text, its number of words and the hashes of its k-grams of both lengths."""
    words = find_words(flat_texts(column), ALPHANUMERIC)
    for a, b in zip(words.first, words.first[1:]):
        own = words.hashes[a:b]
        yield int(b - a), rolling_hashes(own, PHRASE_GRAM).view(np.int64), rolling_hashes(own, TEXT_GRAM).view(np.int64)


def _positions(templates: list[Template]) -> list[tuple]:
    rows = [(_END, -1, 0, 0)]
    for number, (template, (_, short, long)) in enumerate(zip(templates, _grams(pa.array([t.text for t in templates], pa.string())))):
        grams = short if template.whole else long
        if len(grams) == 0:
            raise ValueError(f"a template needs {PHRASE_GRAM if template.whole else TEXT_GRAM} words: {template.text!r}")
        rows += [(int(gram), number, position, len(grams)) for position, gram in enumerate(grams)]
    return rows


def license_spans(docs: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """``doc_id, text_hash, n_words, label, phrase, first_word, coverage``: a row per place where a template stands.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs of letters, digits and
    non-ASCII characters, counted from 0, with A-Z in lower case. ``coverage`` is the share of the
    template's k-grams found, 1 for a phrase or name. A document without any place has one row whose ``label``,
    ``phrase``, ``first_word`` and ``coverage`` are null.

    Rows with equal id and text count as one; texts that share an id stay apart by ``text_hash``. A null
    text is empty and has no words. ``templates`` is sent to every task, so it must be a short list.
    """
    templates = default_templates() if templates is None else templates
    spark = docs.sparkSession

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, every = [], []
            for n, short, long in _grams(batch.column("text")):
                counts.append(n)
                every += [short, long, np.array([_END])]
            sizes = np.array([len(x) for x in every]).reshape(-1, 3)
            first = np.concatenate([[0], np.cumsum(sizes.sum(1))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(first), pa.array(np.concatenate(every)))
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(counts), pa.array(sizes[:, 0]), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_words", "n_short", "grams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    hashed = texts.mapInArrow(grams, f"doc_id {kind}, text_hash long, n_words long, n_short long, grams array<long>")
    every = hashed.select("doc_id", "text_hash", "n_words", "n_short", F.posexplode("grams").alias("place", "gram"))
    positions = spark.createDataFrame(_positions(templates), "gram long, template int, position int, n_grams int")

    document = ["doc_id", "text_hash", "n_words"]
    start = F.when(F.col("template") >= 0, F.col("place") - F.when(F.col("place") >= F.col("n_short"), F.col("n_short")).otherwise(0) - F.col("position"))
    voted = every.join(F.broadcast(positions), "gram").withColumn("diagonal", start)
    diagonals = voted.groupBy(*document, "template", "n_grams", "diagonal").agg(F.collect_set("position").alias("votes"))

    about = spark.createDataFrame([(i, t.label, t.phrase, t.whole) for i, t in enumerate(templates)], "template int, label string, phrase boolean, whole boolean")
    known = diagonals.join(F.broadcast(about), "template", "left")
    inside = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = F.col("whole") | (F.col("diagonal") - F.lag("diagonal").over(inside) > DRIFT)
    spans = (
        known.withColumn("span", F.sum(F.when(apart, 1).otherwise(0)).over(inside))
        .groupBy(*document, "template", "n_grams", "label", "phrase", "whole", "span")
        .agg(F.min("diagonal").alias("first_word"), F.array_distinct(F.flatten(F.collect_list("votes"))).alias("found"))
        .withColumn("coverage", F.when(F.col("label").isNotNull(), F.size("found") / F.col("n_grams")))
    )
    version = ~F.col("label").rlike(_VERSIONED) | F.array_contains("found", F.col("n_grams") - 1)
    enough = (F.col("coverage") >= F.when(F.col("whole"), 1.0).otherwise(MIN_COVERAGE)) & version
    return spans.where(F.col("label").isNull() | enough).select(*document, "label", "phrase", "first_word", "coverage")


def license_summary(spans: DataFrame) -> DataFrame:
    """One row per document of :func:`license_spans`.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about phrases alone; ``labels`` has
    those of license texts too, and ``score`` is the best coverage, 0 without any place.
    """

    def joined(when: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(when, F.col("label")))), ",")

    phrase = F.col("phrase")
    return (
        spans.groupBy("doc_id", "text_hash", "n_words")
        .agg(
            F.count(F.when(phrase, 1)).alias("n_base"),
            F.min(F.when(phrase, F.col("first_word"))).cast("long").alias("first_word"),
            F.max(F.when(phrase, F.col("first_word"))).cast("long").alias("last_word"),
            joined(phrase).alias("base_labels"),
            joined(F.lit(True)).alias("labels"),
            F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"),
        )
        .drop("text_hash")
    )
