"""Find licence notices by exact phrases and by an exact set-similarity join with notice templates.

A sentence meets a template when it holds at least 80% of the template's
distinct words, and gets its label if the words that tell the notice from
similar ones are among them.  Template words are ordered by how many documents use them,
rarest first.  A sentence that meets a template must hold one of its rarest
``size - needed + 1`` words (its prefix), so only documents with such a word
are cut into sentences, and only sentences with one are joined.  Length and
position then bound the overlap before it is counted.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tejado.llm.common import join_side, lower_ascii, row_key, stored

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Published notices are wrapped, so a single line break doesn't end a sentence.
SENTENCE_END = r"\n\s*\n|(?<=[.!?;])\s+"
MIN_PERCENT = 80

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Opening words of common notices, with the label that each gives and the words that tell it from similar ones.
TEMPLATES = [
    ("mit", "released under the mit license", "mit"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission"),
    ("apache", "licensed under the apache license version 2 0", "apache"),
    ("gpl", "licensed under the gnu general public license version 3", "gnu"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "gnu"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc nc"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "commons attribution"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla"),
    ("reserved", "all rights reserved no part of this publication may be reproduced", "reserved"),
]


def words_of(text: Column) -> Column:
    """Runs of ASCII digits, letters and non-ASCII characters, A-Z in lower case; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _literal(words) -> Column:
    return F.array(*[F.lit(w) for w in words])


def phrase_places(words: Column, phrase: str) -> Column:
    """Word numbers, from 0, at which the phrase starts."""
    parts = phrase.split()
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.reduce(
        F.array(*[F.get(words, i + k) == part for k, part in enumerate(parts)]), F.lit(True),
        lambda all_so_far, one: all_so_far & F.coalesce(one, F.lit(False))))
    # Few documents hold all words of a phrase; only those are searched.
    possible = F.lit(True)
    for part in parts:
        possible = possible & F.array_contains(words, part)
    return F.when(possible, starts).otherwise(F.array().cast("array<int>"))


def template_index(docs: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES) -> list[dict]:
    """Templates with their words ordered by the number of documents in ``docs`` (``words``) that use them."""
    vocabulary = sorted({w for _, notice, _ in templates for w in notice.split()})
    used = docs.select(F.explode(F.array_intersect("words", _literal(vocabulary))).alias("word"))
    frequency = dict(used.groupBy("word").count().collect())  # one row for each word of the templates at most
    index = []
    for number, (label, notice, telling) in enumerate(templates):
        ordered = sorted(set(notice.split()), key=lambda w: (frequency.get(w, 0), w))
        index.append({"template": number, "label": label, "ordered": ordered, "telling": telling.split(),
                      "needed": ceil(len(ordered) * MIN_PERCENT / 100)})
    return index


def similar_sentences(docs: DataFrame, index: list[dict]) -> DataFrame:
    """Every sentence of ``docs`` (``key, text, words``) that meets a template: ``key, label, score``."""
    ranked = sorted({w for t in index for w in t["ordered"]})
    prefixes = [(w, at, t["template"], t["label"], t["ordered"], t["telling"], t["needed"])
                for t in index for at, w in enumerate(t["ordered"][:len(t["ordered"]) - t["needed"] + 1])]
    prefix_words = _literal(sorted({p[0] for p in prefixes}))
    table = F.broadcast(docs.sparkSession.createDataFrame(
        prefixes, "word string, at int, template int, label string, ordered array<string>, telling array<string>, needed int"))
    sentences = (docs.filter(F.arrays_overlap("words", prefix_words))
                 .select("key", F.explode(F.split("text", SENTENCE_END)).alias("sentence"))
                 .select("key", F.array_intersect(words_of(F.col("sentence")), _literal(ranked)).alias("held"))
                 .filter((F.size("held") >= min(t["needed"] for t in index))
                         & F.arrays_overlap("held", prefix_words)))
    met = (sentences.withColumn("word", F.explode(F.array_intersect("held", prefix_words))).join(table, "word")
           # Length: enough words held.  Position: enough words of the template from this one on.
           .filter((F.size("held") >= F.col("needed")) & (F.size("ordered") - F.col("at") >= F.col("needed"))))
    overlap = F.size(F.array_intersect("held", "ordered"))
    return (met.withColumn("overlap", overlap)
            .filter((F.col("overlap") >= F.col("needed")) & (F.size(F.array_except("telling", "held")) == 0))
            .select("key", "label", (F.col("overlap") / F.size("ordered")).alias("score")))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str, str]] = TEMPLATES) -> DataFrame:
    """Licence notices of every row of ``docs``.

    Returns ``id, n_words, n_base`` (places of all phrases), ``first_word,
    last_word`` (their smallest and largest start; else null),
    ``base_labels, labels`` (of phrases; of phrases and templates; sorted and
    joined by commas) and ``score``: 1 with a phrase, else the largest share
    of a template that a sentence holds, 0 without one.

    Null and empty texts have no words and no labels.  Repeated rows get the
    same result.  An empty table gives an empty one.
    """
    read = docs.select(docs[id_column].alias("id"), row_key(docs, id_column, text).alias("key"),
                       docs[text].alias("text"), words_of(docs[text]).alias("words"))
    similar = stored(similar_sentences(read, template_index(read, templates)).groupBy("key").agg(
        F.collect_set("label").alias("more"), F.max("score").alias("similar")), "licenses")
    places = read.select("id", "key", F.size("words").cast("long").alias("n_words"), *[
        phrase_places(F.col("words"), phrase).alias(f"at{i}") for i, phrase in enumerate(phrases)])
    columns = [F.col(f"at{i}") for i in range(len(phrases))]
    every = F.concat(*columns)
    own = F.array_compact(F.array(*[F.when(F.size(c) > 0, label) for c, label in zip(columns, phrases.values())]))
    found = places.select("id", "key", "n_words", F.size(every).cast("long").alias("n_base"),
                          F.array_min(every).cast("long").alias("first_word"),
                          F.array_max(every).cast("long").alias("last_word"), F.array_distinct(own).alias("own"))
    both = F.array_union("own", F.coalesce("more", F.array().cast("array<string>")))
    return (found.join(join_side(similar, 128), "key", "left")
            .select("id", "n_words", "n_base", "first_word", "last_word",
                    F.array_join(F.array_sort("own"), ",").alias("base_labels"),
                    F.array_join(F.array_sort(both), ",").alias("labels"),
                    F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("similar", F.lit(0.0))).alias("score")))
