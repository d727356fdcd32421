"""Keep one occurrence of each line that repeats across documents, small edits included.

Lines are compared by their words: letters and digits only, in lower case.  From each
word's start a run of letters is hashed, across the words after it, and
a line is known by its smallest hashes.  An edit changes only the runs that
hold it, so lines with few edits still share some of them; each is a bucket.
All lines of a bucket that are alike in size are compared.  In a crowded one, such
as that of a sentence found in many longer lines, a line is compared with the
first of its size, and then with every line that isn't in its group by then.
An edit changes few of a line's letters and short runs, so pairs that differ in more
of them than the edits allowed could change are left out at little cost.  The others are confirmed by
edit distance and must name the same figures, and connected lines form one group.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejado.llm.common import join_side, row_key, stored, with_library
from tejado.llm.components import connected_components

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Shorter lines repeat by nature ("Yes.", "Read more") and are left alone.  In scripts that don't part words, characters count.
MIN_WORDS = 5
MIN_UNPARTED = 10
UNPARTED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\uA4CF\uF900-\uFAFF]"
MAX_EDIT_PERCENT = 10
# The space and frequent letters, about two thirds of a text in Latin script.
FREQUENT = " etanrhi"
# Letters of the pieces in which two texts are compared first.
PIECE = 60
# Letters in a run of short lines and of longer ones; lines about as long as the limit have both.
SHORT_RUN, LONG_RUN = 9, 12
SHORT_SIZE = 60
# Smallest run hashes kept of each line.
KEPT_RUNS = 12
# A bucket of more lines is crowded.
CROWD = 20
# Classes in which a line's letters are counted, by their last bits; Latin letters have one each.
LETTER_CLASSES = 32
# Letters of the runs that two texts are compared by before their edit distance, and how many letters are looked at together.
GRAM = 4
PORTION_LETTERS = 500_000
# Edits of texts up to this size are counted by Spark's own function, whose time grows with the square of the size.
SHORT_TEXT = 100
# Lines that a Python worker gets at once, in bytes.
WORKER_BYTES = 4 * 1024 * 1024
# Letters that must agree for two texts to be read on side by side.
STEP = 8


def line_words(line: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(line), NOT_WORD), "")


def numbered_lines(docs: DataFrame) -> DataFrame:
    """Lines of ``docs`` (``id, key, text``): ``id, key, line, words, content``."""
    return (docs.select("id", "key", F.posexplode(F.split("text", "\n")).alias("line", "raw"))
            .select("id", "key", "line", line_words(F.col("raw")).alias("words"))
            .withColumn("content", F.xxhash64("words")))


def _hashed_runs(texts: list[str], figures: np.ndarray, letters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``KEPT_RUNS`` smallest different hashes of each text's runs of ``letters`` letters and spaces, one from each word's start.

    Returns the text's number, the hash and the run's place.  The last words have fewer letters after them and no run,
    but for a text shorter than a run.  ``figures`` are hashes that tell texts with other figures apart.
    """
    codes = np.frombuffer(("\0" * letters + " ").join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + letters + 1
    first = np.cumsum(sizes) - sizes + letters
    starts = np.flatnonzero(codes[:-letters] == 32)
    owner = np.searchsorted(first, starts, "right") - 1
    whole = (codes[starts + letters] != 0) | (starts == first[owner])
    starts, owner = starts[whole], owner[whole]
    hashes = figures[owner].astype(np.uint64)
    for i in range(1, letters + 1):
        hashes = (hashes ^ codes[starts + i]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    order = np.lexsort((hashes, owner))
    hashes, owner, place = hashes[order], owner[order], (starts - first[owner] + 1)[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner, place = hashes[new], owner[new], place[new]
    kept = np.arange(len(owner)) - np.searchsorted(owner, owner) < KEPT_RUNS
    return owner[kept], hashes[kept].astype(np.int64), place[kept].astype(np.int32)


def letter_counts(texts: list[str]) -> pa.Array:
    """Number of letters of each class in each text, up to 32767."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts)) * LETTER_CLASSES, np.fromiter(map(len, texts), np.int64, len(texts)))
    counts = np.bincount(owner + codes % LETTER_CLASSES, minlength=len(texts) * LETTER_CLASSES)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * LETTER_CLASSES, pa.int32()),
                                    pa.array(np.minimum(counts, 32767), pa.int16()))


def line_runs(parted: pa.Array, size: pa.Array, figures: pa.Array) -> pa.Array:
    """Hashes and places of each line's runs: short runs of short lines, long ones of longer lines, and both near the limit."""
    texts, sizes, marks = parted.to_pylist(), size.to_numpy(zero_copy_only=False), figures.to_numpy(zero_copy_only=False)
    margin, found = SHORT_SIZE * MAX_EDIT_PERCENT // 100, []
    for letters, has in ((SHORT_RUN, sizes <= SHORT_SIZE + margin), (LONG_RUN, sizes >= SHORT_SIZE - margin)):
        rows = np.flatnonzero(has)
        if len(rows):
            owner, hashes, places = _hashed_runs([texts[i] for i in rows], marks[rows], letters)
            found.append((rows[owner], hashes, places))
    owner, hashes, places = map(np.concatenate, zip(*found)) if found else (np.empty(0, int),) * 3
    order = np.argsort(owner, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner.astype(int), minlength=len(texts)))])
    runs = pa.StructArray.from_arrays([pa.array(hashes[order], pa.int64()), pa.array(places[order], pa.int32())], ["bucket", "place"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)


def line_marks(letters: pa.Array, parted: pa.Array, size: pa.Array, figures: pa.Array) -> pa.Array:
    """``runs`` and ``counts`` of each line."""
    return pa.StructArray.from_arrays([line_runs(parted, size, figures), letter_counts(letters.to_pylist())], ["runs", "counts"])


def with_runs(lines: DataFrame) -> DataFrame:
    """``id, key, line, content, size, counts, runs`` of numbered lines that are long enough, stored.

    ``size`` counts the letters and the spaces between words, and ``counts`` its letters by class; ``runs`` are
    the smallest different hashes of the line's runs of letters, with their places.
    """
    letters = F.array_join("words", " ")
    long_enough = F.when(F.size("words") >= MIN_WORDS, True).otherwise(
        F.regexp_count(letters, F.lit(UNPARTED)) >= MIN_UNPARTED)
    parted = (lines.filter(long_enough).withColumn("letters", letters)
              .withColumn("size", F.length("letters"))
              # Texts without characters from U+0E00 on hold no such script, which is quicker to see.
              .withColumn("parted", F.when(F.col("letters").rlike(r"[\u0E00-\uFFFF]"), F.trim(
                  F.regexp_replace("letters", f"({UNPARTED})", "$1 "))).otherwise(F.col("letters")))
              .withColumn("figures", _figures("letters")))
    with_library(lines.sparkSession)
    marks = F.arrow_udf(line_marks, "runs array<struct<bucket:bigint,place:int>>, counts array<smallint>")
    marked = parted.withColumn("marks", marks("letters", "parted", "size", F.xxhash64("figures")))
    return stored(marked.select("id", "key", "line", "content", "size", "marks.counts", "marks.runs"), "line_dedup", WORKER_BYTES)


def _members(lines: DataFrame) -> DataFrame:
    """``bucket, content, size, place, n`` of the buckets that several lines share, stored.

    Equal lines count once.  ``n`` is the bucket's number of lines.
    """
    place = F.xxhash64("key", "line")
    repeated = stored(lines.groupBy("content").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
                      .filter("n > 1").select("content", "first"), "line_dedup")
    once = lines.join(join_side(repeated, 16), "content", "left").filter(F.col("first").isNull() | (place == F.col("first")))
    buckets = once.select("content", "size", F.explode("runs").alias("run")).select(
        "run.bucket", "content", "size", "run.place")
    return stored(buckets.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).filter("n > 1"), "line_dedup")


# Lines within the edits allowed differ no more than these in size, nor in the place of a run that both have.
ALIKE = " and ".join(f"abs(a.{what} - b.{what}) <= greatest(a.size, b.size) * {MAX_EDIT_PERCENT} div 100"
                     for what in ("size", "place"))


def _similar_pairs(members: DataFrame) -> DataFrame:
    """Pairs of contents (``a, b``) to compare first: all of a bucket, and in a crowded one each with the first of its size."""
    few = members.filter(f"n <= {CROWD}")
    pairs = few.alias("a").join(few.alias("b"), "bucket").filter(f"a.content < b.content and {ALIKE}")
    crowded = members.filter(f"n > {CROWD}").withColumn("band", _size_band("size"))
    first = crowded.groupBy("bucket", "band").agg(F.min(F.struct("content", "size", "place")).alias("first")).select(
        "bucket", "band", "first.*")
    more = first.alias("a").join(crowded.alias("b"), ["bucket", "band"]).filter(f"a.content < b.content and {ALIKE}")
    columns = [F.col("a.content").alias("a"), F.col("b.content").alias("b")]
    return stored(pairs.select(*columns).union(more.select(*columns)).distinct(), "line_dedup")


def _size_band(size: str) -> Column:
    """Number of the size's band; sizes within the edits allowed lie in the same band or in neighbouring ones."""
    return F.floor(F.log(F.col(size)) / F.log(F.lit(100 / (100 - MAX_EDIT_PERCENT)))).cast("int")


# Each edit changes the counts of two classes at most, by one.
SIMILAR_COUNTS = (" + ".join(f"abs(int(a.counts[{i}]) - b.counts[{i}])" for i in range(LETTER_CLASSES))
                  + f" <= 2 * (greatest(a.size, b.size) * {MAX_EDIT_PERCENT} div 100)")


def _remaining_pairs(members: DataFrame, groups: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs of crowded buckets that aren't in one group yet and have similar counts of letters, stored."""
    crowded = stored(members.filter(f"n > {CROWD}").join(join_side(groups, 24), "content", "left")
                     .withColumn("group", F.coalesce("component", "content")).drop("component", "n"), "line_dedup")
    wanted = stored(crowded.select("content").distinct(), "line_dedup")
    counts = lines.join(join_side(wanted, 16), "content", "left_semi").groupBy("content").agg(F.first("counts").alias("counts"))
    banded = stored(crowded.join(counts, "content").withColumn("band", _size_band("size")), "line_dedup")
    # Lines of neighbouring bands meet in the upper one.
    seeking = banded.withColumn("own", F.col("band")).withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    pairs = seeking.alias("a").join(banded.alias("b"), ["bucket", "band"]).filter(
        f"(a.own < band or a.content < b.content) and a.group <> b.group and {ALIKE} and {SIMILAR_COUNTS}")
    return stored(pairs.select(F.least("a.content", "b.content").alias("a"), F.greatest("a.content", "b.content").alias("b"))
                  .distinct(), "line_dedup")


def _figures(text: str) -> Column:
    """The figures of a text; most have none, which is quicker to see than to cut them out."""
    return F.when(F.col(text).rlike("[0-9]"), F.regexp_replace(text, "[^0-9]+", " ")).otherwise(" ")


def _few_edits(a: str, b: str) -> str:
    """Whether two texts have the same figures and differ in at most a tenth of the longer one's letters, as SQL."""
    allowed = f"greatest(length({a}), length({b})) * {MAX_EDIT_PERCENT} div 100"
    rare_a, rare_b = (f"translate({text}, '{FREQUENT}', '')" for text in (a, b))
    pieces = (f"aggregate(sequence(0, greatest(length({a}), length({b})) div {PIECE}), 0, (n, i) -> n + levenshtein("
              f"substring({a}, i * {PIECE} + 1, {PIECE}), substring({b}, i * {PIECE} + 1, {PIECE})))")
    # The cost grows with the square of the length.  Texts without their frequent letters need no more edits than
    # whole ones, so most other pairs are told apart by the short rest; and whole texts need no more than
    # their pieces do one by one, which is enough to tell most similar pairs.
    return (f"CASE WHEN ({a} RLIKE '[0-9]' OR {b} RLIKE '[0-9]') "
            f"AND regexp_replace({a}, '[^0-9]+', ' ') <> regexp_replace({b}, '[^0-9]+', ' ') THEN false "
            f"WHEN levenshtein({rare_a}, {rare_b}, cast({allowed} as int)) < 0 THEN false "
            f"WHEN {pieces} <= {allowed} THEN true "
            f"ELSE levenshtein({a}, {b}, cast({allowed} as int)) >= 0 END")


def _changed_grams(a: list[str], b: list[str]) -> np.ndarray:
    """For each pair of texts, at most the number of runs of ``GRAM`` letters that only one of them has, repeats counted."""
    sizes = np.array([len(x) + len(y) for x, y in zip(a, b)])
    widths = 2 * sizes + 1
    starts = np.cumsum(widths) - widths

    def counts(texts: list[str]) -> np.ndarray:
        letters = np.frombuffer(("\0" * GRAM).join([*texts, ""]).encode("utf-32-le"), np.uint32)
        grams = np.zeros(len(letters) - GRAM + 1, np.uint32)
        for i in range(GRAM):
            grams = grams * np.uint32(0x9E3779B1) + letters[i:i + len(grams)]
        grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        slots = (grams[letters[:len(grams)] != 0].astype(np.uint64) * widths[owner].astype(np.uint64)) >> np.uint64(32)
        return np.bincount(starts[owner] + slots.astype(np.int64), minlength=int(widths.sum()))

    return np.add.reduceat(np.abs(counts(a) - counts(b)), starts)


def few_edits_seen(a: str, b: str, most: int) -> bool:
    """Whether reading both texts side by side turns one into the other with at most so many edits.

    Where they differ, it goes on at the next piece of ``a`` found in ``b`` nearby.
    That need not be the shortest way, so only True is certain.
    """
    i = j = edits = 0
    while edits <= most:
        while a[i:i + STEP] == b[j:j + STEP] and i < len(a) and j < len(b):
            i, j = i + STEP, j + STEP
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j = i + 1, j + 1
        if i >= len(a) or j >= len(b):
            return edits + max(len(a) - i, len(b) - j, 0) <= most
        for skipped in range(most - edits + 1):
            found = b.find(a[i + skipped:i + skipped + STEP], j, j + skipped + 2 * STEP)
            if found >= 0:
                break
        else:
            return False
        edits += max(skipped, found - j)
        i, j = i + skipped, found
    return False


def edit_distance(a: str, b: str) -> int:
    """Letters to change, put in or leave out to turn one text into the other.

    A whole column of the distance table is two numbers, one bit for each letter
    of ``a``, that say where it rises and where it falls (Myers, 1999; Hyyrö, 2003).
    """
    start = len(commonprefix((a, b)))
    a, b = a[start:], b[start:]
    end = len(commonprefix((a[::-1], b[::-1])))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    rises, falls, distance = every, 0, len(a)
    for letter in b:
        equal = places.get(letter, 0)
        diagonal = ((((equal & rises) + rises) ^ rises) | equal | falls) & every
        up, down = falls | (every ^ (diagonal | rises)), diagonal & rises
        distance += bool(up & last) - bool(down & last)
        up = (up << 1 | 1) & every
        rises, falls = (down << 1) & every | (every ^ (diagonal | up)), up & diagonal
    return distance


def compare_texts(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether each two texts are within the edits allowed; null for short ones that may be.

    Most pairs differ in more short runs than the edits allowed can change, and need no edit distance.
    """
    sizes = np.maximum(a.str.len(), b.str.len()).to_numpy(np.int64)
    allowed = sizes * MAX_EDIT_PERCENT // 100
    portions = np.cumsum(sizes) // PORTION_LETTERS
    changed = [_changed_grams(a[portions == p].tolist(), b[portions == p].tolist()) for p in np.unique(portions)]
    # An edit takes away and adds as many runs as hold one letter.
    maybe = np.concatenate([np.empty(0), *changed]) <= 2 * GRAM * allowed
    return pd.Series([bool(close) and (None if size <= SHORT_TEXT else few_edits_seen(x, y, most) or edit_distance(x, y) <= most)
                      for x, y, size, most, close in zip(a, b, sizes, allowed, maybe)], dtype=object)


def _letters(wanted: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """``content, letters`` of the ``wanted`` contents, each read from the first line that has it, stored."""
    places = stored(lines.join(join_side(wanted, 16), "content").groupBy("content").agg(
        F.min(F.struct("key", "line")).alias("place")).select("content", "place.key", "place.line"), "line_dedup")
    sources = stored(places.select("key").distinct(), "line_dedup")
    raw = docs.join(join_side(sources, 16), "key", "left_semi").select(
        "key", F.posexplode(F.split("text", "\n")).alias("line", "raw"))
    return stored(raw.join(join_side(places, 32), ["key", "line"])
                  .select("content", F.array_join(line_words(F.col("raw")), " ").alias("letters"))
                  .dropDuplicates(["content"]), "line_dedup")


def _confirmed(pairs: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the stored ``pairs`` that differ in few edits, stored."""
    wanted = stored(pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct(), "line_dedup")
    letters = _letters(wanted, lines, docs)
    with_library(docs.sparkSession)
    return stored(pairs.join(letters.select(F.col("content").alias("a"), F.col("letters").alias("la")), "a")
                  .join(letters.select(F.col("content").alias("b"), F.col("letters").alias("lb")), "b")
                  .filter(_figures("la") == _figures("lb"))
                  .withColumn("similar", F.pandas_udf(compare_texts, "boolean")("la", "lb"))
                  .filter(f"CASE WHEN similar IS NULL THEN {_few_edits('la', 'lb')} ELSE similar END").select("a", "b"), "line_dedup", WORKER_BYTES)


def _groups(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """``content, component`` of the contents similar to others, but for the smallest of each group, stored."""
    members = _members(lines)
    links = _confirmed(_similar_pairs(members), lines, docs)
    groups = stored(connected_components(links).withColumnRenamed("node", "content"), "line_dedup")
    more = _remaining_pairs(members, groups, lines)
    if not more.head(1):
        return groups
    links = links.union(_confirmed(more, lines, docs))
    return stored(connected_components(links).withColumnRenamed("node", "content"), "line_dedup")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to drop from ``docs`` (``id, key, text``): ``key, lines`` with the line numbers, stored."""
    lines = with_runs(numbered_lines(docs))
    groups = _groups(lines, docs)
    place = F.coalesce("id", F.lit((1 << 63) - 1))  # rows without id come last
    grouped = (lines.select("content", "key", "line", place.alias("id")).join(join_side(groups, 24), "content", "left")
               .select(F.coalesce("component", "content").alias("group"), "id", "key", "line"))
    first = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id")).filter("n > 1")
    repeats = stored(grouped.join(first.drop("n"), "group"), "line_dedup")
    kept = repeats.filter("id = first_id").groupBy("group").agg(F.min("line").alias("first_line"))
    dropped = repeats.join(kept, "group").filter("id <> first_id or line <> first_line")
    return stored(dropped.groupBy("key").agg(F.collect_set("line").alias("lines")), "line_dedup")


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated lines: ``row`` (its columns as they were), ``text, n_lines, n_dropped``.

    Of each group of equal or similar lines the one in the smallest id, and
    there the first, stays.  Every row stays, if need be with an empty text.
    Lines of fewer than five words stay, unless they hold ten characters of a
    script that doesn't part words.  A null text stays null, with no
    lines.  Rows that repeat id and text keep the same lines.  An empty
    table gives an empty one.
    """
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text].alias("text"),
                         row_key(docs, id_column, text).alias("key"))
    dropped = repeated_lines(docs.select(docs[id_column].cast("long").alias("id"),
                                         row_key(docs, id_column, text).alias("key"), docs[text].alias("text")))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "lines")
    return (packed.join(join_side(dropped, 128), "key", "left")
            .withColumn("_all", lines)
            .select("row", F.when(F.col("lines").isNull(), F.col("text")).otherwise(
                F.array_join(F.transform(kept, lambda i: F.get("_all", i)), "\n")).alias("text"),
                F.coalesce(F.size("_all"), F.lit(0)).cast("long").alias("n_lines"),
                F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_dropped")))
