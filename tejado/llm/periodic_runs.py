"""Find stretches of text that repeat with a period, by recompression.

The words of many texts form one sequence of numbers.  Rounds of block and
pair compression shorten it: a block of one repeated symbol becomes a new
symbol, then neighbours from two halves of the alphabet become new symbols
in pairs.  The rules form a grammar with run lengths in which equal
stretches are parsed alike, but for their ends.  How far two places agree
is therefore found by climbing the rounds and coming down again, in steps
that grow with the logarithm of that length.

A stretch of period p holds two neighbouring points of a grid whose steps
are as long as p.  The grids of all periods together have about n log n
points; where the words at a point and one period on are equal, extending
both ways gives the exact run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejado.llm.common import with_library

MIN_WORDS = 12
# Characters of texts that are searched together, and places that are extended together.
PORTION_CHARS = 2_500_000
PORTION_PLACES = 500_000
RUNS = "array<struct<start:long,length:long,period:long>>"


class Round:
    """One round of compression: the symbols before it and how they are grouped.

    ``group`` is each symbol's group, ``first`` the first symbol of each
    group; in a round of blocks, groups hold one repeated symbol.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, blocks: bool):
        self.symbols, self.blocks = symbols, blocks
        self.first = np.flatnonzero(starts)
        self.group = np.cumsum(starts) - 1
        self.end = np.append(self.first[1:], len(symbols))

    def compressed(self) -> np.ndarray:
        """One symbol for each group, equal for equal groups."""
        second = self.end - self.first if self.blocks else np.where(
            self.end - self.first == 2, self.symbols[np.minimum(self.first + 1, len(self.symbols) - 1)] + 1, 0)
        return pd.factorize(self.symbols[self.first].astype(np.int64) << 32 | second)[0]

    def step(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from ``a`` and ``b`` on within the groups there."""
        agree = self.symbols[a] == self.symbols[b]
        if self.blocks:
            return np.where(agree, np.minimum(self.end[self.group[a]] - a, self.end[self.group[b]] - b), 0)
        return agree.astype(np.int64)


class Grammar:
    """Rounds of compression of a sequence that ends in a symbol of its own."""

    def __init__(self, symbols: np.ndarray):
        rng = np.random.default_rng(20_260)
        self.rounds: list[Round] = []
        while len(symbols) > 1:
            differs = np.append(True, symbols[1:] != symbols[:-1])
            if self.rounds and self.rounds[-1].blocks:
                left = rng.integers(0, 2, symbols.max() + 1).astype(bool)[symbols]
                made = Round(symbols, ~np.append(False, left[:-1] & ~left[1:]), False)
            else:
                made = Round(symbols, differs, True)
            self.rounds.append(made)
            symbols = made.compressed()
        self.top = symbols

    def common_length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words agree from each place ``a`` and the later place ``b`` on."""
        length_from = a
        turned: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        active = np.arange(len(a))
        for level in self.rounds:
            # Leave groups that were entered in the middle; then both places start a group, or differ here.
            inside = (level.first[level.group[a]] != a) | (level.first[level.group[b]] != b)
            step = np.where(inside, level.step(a, b), 0)
            a, b = a + step, b + step
            group_a, group_b = level.group[a], level.group[b]
            up = (level.first[group_a] == a) & (level.first[group_b] == b) & (level.symbols[a] == level.symbols[b])
            turned.append((active[~up], a[~up], b[~up]))
            active, a, b = active[up], group_a[up], group_b[up]
        places, a, b = active, a, b
        for level, (more, more_a, more_b) in zip(reversed(self.rounds), reversed(turned)):
            a, b = level.first[a], level.first[b]
            step = level.step(a, b)
            places = np.concatenate([places, more])
            a, b = np.concatenate([a + step, more_a]), np.concatenate([b + step, more_b])
        end = np.empty_like(length_from)
        end[places] = a
        return end - length_from


def _candidates(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points whose word comes again one period on, with that period, in portions.

    The texts lie in ``words`` by falling size, so the texts that are long
    enough for a period come first.
    """
    ends = np.cumsum(sizes + 1)
    places, periods, held = [], [], 0
    for period in range(1, sizes[0] // 2 + 1):
        end = ends[np.searchsorted(-sizes, -max(MIN_WORDS, 2 * period), "right") - 1]
        step = max(period, MIN_WORDS - period)
        found = np.flatnonzero(words[:end - period:step] == words[period:end:step]) * step
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
            held += len(found)
        if held > PORTION_PLACES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, by start and period.

    ``words`` holds texts by falling size, each followed by a number that
    occurs nowhere else, so no run reaches from one text into the next.
    """
    runs = np.empty((0, 3), np.int64)
    if not len(sizes) or sizes[0] < MIN_WORDS:
        return runs
    forward, backward = Grammar(words), Grammar(np.append(words[-2::-1], words[-1]))
    last = len(words) - 2
    for place, period in _candidates(words, sizes):
        after = forward.common_length(place, place + period)
        # The reversed sequence starts with the last word, and there the later place comes first.
        before = backward.common_length(last - place - period, last - place) - 1
        length = before + after + period
        whole = length >= np.maximum(MIN_WORDS, 2 * period)
        found = np.stack([place - before, length, period], axis=1)[whole]
        runs = np.unique(np.concatenate([runs, found]), axis=0)
        # A run is also found with multiples of its period; the smallest comes first.
        runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[str | None]) -> pd.DataFrame:
    """Number of words, runs and text without repetitions of each text."""
    split = [(t or "").encode().split() for t in texts]
    order = sorted(range(len(split)), key=lambda i: -len(split[i]))
    sizes = np.fromiter((len(split[i]) for i in order), np.int64, len(order))
    words = np.full(int(sizes.sum()) + len(sizes), -1)
    ends = np.cumsum(sizes + 1)
    flat = np.empty(int(sizes.sum()), object)
    flat[:] = [word for i in order for word in split[i]]
    numbers, known = pd.factorize(flat)
    separators = np.zeros(len(words), bool)
    separators[ends - 1] = True
    words[~separators] = numbers
    words[separators] = len(known) + np.arange(len(sizes))

    runs = find_runs(words, sizes)
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped) == 0
    found = np.append(np.searchsorted(runs[:, 0], ends - sizes - 1), len(runs))
    out: list = [None] * len(texts)
    for at, i in enumerate(order):
        start = ends[at] - sizes[at] - 1
        own = runs[found[at]:found[at + 1]] - [start, 0, 0]
        text = b" ".join(word for word, keep in zip(split[i], kept[start:start + sizes[at]].tolist()) if keep)
        out[i] = (len(split[i]), [dict(zip(("start", "length", "period"), run)) for run in own.tolist()], text.decode())
    return pd.DataFrame(out, columns=["n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Stretches of words that repeat with a period, and each text without the repetitions.

    A run is a stretch of at least twelve words and two periods that no
    neighbouring word continues; words are separated by ASCII white space
    and compared exactly.  Returns ``id, n_words``, ``runs`` (start,
    length and smallest period of each, by start and period) and
    ``collapsed`` (the words that don't lie behind the first period of any run,
    separated by single spaces).

    Null, empty and blank texts have no words and no runs.  Every row gives
    one row.  A text is searched whole in one task, in memory of a few
    hundred bytes a word.
    """
    with_library(docs.sparkSession)
    key = docs.schema[id_column].dataType.simpleString()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            portion = batch["text"].str.len().fillna(0).cumsum() // PORTION_CHARS
            for _, few in batch.groupby(portion, sort=False):
                found = _search([None if pd.isna(t) else t for t in few["text"]])
                found.insert(0, "id", few["id"].to_numpy())
                yield found

    return docs.select(docs[id_column].alias("id"), docs[text].alias("text")).mapInPandas(
        search, f"id {key}, n_words long, runs {RUNS}, collapsed string")
