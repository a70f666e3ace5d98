"""Find license notices in documents by voting on diagonals.

Every run of three words of a document is joined to the places where the known notices have it.
A match at word p of the document and word t of a notice votes for the diagonal p - t, the place
where the notice would start.  A notice that stands in the text word for word gives one diagonal
all its votes.  If words were added, left out or changed, the votes fall on neighbouring diagonals;
these are merged, and the span counts if it covers most of the notice without being much longer.
Short phrases must stand word for word.

Only the matches leave the scan of the texts, and the notices are few, so no text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.llm.text import mixed_hash, written

GRAM = 3
EXACT_WORDS = 8  # shorter notices must stand word for word
LEAST_COVER = 0.75  # of the words of a longer one
SHIFT = 12  # words by which neighbouring diagonals of one notice may lie apart
PIECE = 100_000  # words of a text that are sent on at once

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # after lower-casing A-Z

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "licensed under a Creative Commons Attribution NonCommercial 4.0 International License": "cc-by-nc",
    "licensed under a Creative Commons Attribution ShareAlike 4.0 International License": "cc-by-sa",
    "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
}


def word_hashes(text: str | None) -> np.ndarray:
    """The words of a text as hashes, without a list of the words."""
    return np.fromiter((xxhash.xxh3_64_intdigest(m[0]) for m in WORD.finditer((text or "").encode().lower())), dtype=np.uint64)


def grams(words: np.ndarray) -> np.ndarray:
    """A hash for each run of `GRAM` words."""
    runs = words
    for k in range(1, GRAM):
        runs = mixed_hash(runs[: len(runs) - 1], words[k:]) if len(runs) > 1 else runs[:0]
    return runs.view(np.int64)


def notice_places(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """(gram, notice, label, n_words, at) for each run of words of each notice; a notice has 3 words or more."""
    rows = []
    for number, (text, label) in enumerate(notices.items()):
        words = word_hashes(text)
        if len(words) < GRAM:
            raise ValueError(f"a notice needs {GRAM} words: {text!r}")
        rows += [(gram, number, label, len(words), at) for at, gram in enumerate(grams(words).tolist())]
    return spark.createDataFrame(rows, "gram bigint, notice int, label string, n_words int, at int")


def matches(docs: DataFrame, notices: dict[str, str]) -> DataFrame:
    """A row for each document and each match of its words with a notice.

    Rows of documents have length, its number of words.  Rows of matches have notice, label,
    n_words, at (the word of the notice) and word (that of the document).
    """
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("length", pa.int64()), ("first", pa.int64()), ("grams", pa.list_(pa.int64()))])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                for doc_id, text in zip(*(column.to_pylist() for column in batch.slice(at, 200).columns)):
                    key = xxhash.xxh3_64_intdigest((text or "").encode()) - (1 << 63)
                    words = word_hashes(text)
                    runs = grams(words)
                    rows.append((doc_id, key, len(words), 0, runs[:PIECE]))
                    rows += [(doc_id, key, None, first, runs[first : first + PIECE]) for first in range(PIECE, len(runs), PIECE)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(split, "doc_id bigint, text_key bigint, length bigint, first bigint, grams array<bigint>")
    own = F.when(F.col("length").isNotNull(), F.array(F.lit(None).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))  # stands for the document itself
    places = pieces.select("doc_id", "text_key", "length", "first", F.posexplode(F.concat("grams", own)).alias("i", "gram"))
    known = notice_places(docs.sparkSession, notices)
    found = places.join(F.broadcast(known), "gram", "left").where("gram is null or notice is not null")  # a row per word of the notices
    return found.select("doc_id", "text_key", F.when(F.col("gram").isNull(), F.col("length")).alias("length"), "notice", "label", "n_words", "at", (F.col("first") + F.col("i")).alias("word"))


def spans(found: DataFrame) -> DataFrame:
    """The notices that the matches bear out: doc_id, text_key, notice, label, start, end (exclusive), share."""
    of_notice = ["doc_id", "text_key", "notice", "label", "n_words"]
    votes = found.where("notice is not null").groupBy(*of_notice, (F.col("word") - F.col("at")).alias("start")).agg(F.collect_set("at").alias("ats"))
    full = F.size("ats") == F.col("n_words") - (GRAM - 1)
    exact = votes.where(full).select(*of_notice, "start", (F.col("start") + F.col("n_words")).alias("end"), F.lit(1.0).alias("share"))

    along = Window.partitionBy("doc_id", "text_key", "notice").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(along) > SHIFT, F.lit(True))
    partial = votes.where(~full & (F.col("n_words") >= EXACT_WORDS)).withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(along))
    merged = partial.groupBy(*of_notice, "group").agg(
        F.array_distinct(F.flatten(F.collect_set("ats"))).alias("ats"),
        F.min(F.col("start") + F.array_min("ats")).alias("start"), F.max(F.col("start") + F.array_max("ats") + GRAM).alias("end"),
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("ats", lambda at: F.sequence(at, at + GRAM - 1)))))
    merged = merged.withColumn("share", covered / F.col("n_words")).where((F.col("share") >= LEAST_COVER) & (F.col("end") - F.col("start") <= F.col("n_words") + SHIFT))
    return exact.unionByName(merged.select(exact.columns)).drop("n_words")


def scan(docs: DataFrame, notices: dict[str, str] = PHRASES | NOTICES) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_words and `notices`, an array in order of place.

    Each entry has start and end (words from 0, end exclusive), label, share (of the notice's words
    that are there) and notice (its place in `notices`).  Null and empty texts have no words.
    Repeated rows give repeated results.  Other columns are not carried.
    """
    found = written(matches(docs, notices), "license-matches")
    entry = F.struct("start", "end", "label", "share", "notice")
    by_text = spans(found).groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(entry)).alias("notices"))
    rows = found.where("length is not null").select("doc_id", "text_key", F.col("length").alias("n_words")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.text_key") == F.col("s.text_key"))
    none = F.array().cast(by_text.schema["notices"].dataType)
    return rows.join(by_text.alias("s"), same, "left").select("d.doc_id", "n_words", F.coalesce("notices", none).alias("notices"))
