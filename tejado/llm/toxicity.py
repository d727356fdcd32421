"""Score documents for toxicity with a learned lexicon that also catches misspelled terms.

Terms are words, and beginnings shared by many words, that labelled toxic
documents use and others don't.  They form a trie.  Each different word of a
text runs through it as a Levenshtein automaton for one edit: before the edit
the word and the trie advance together, and after it only the rest of the
word leads on, so nearly every branch ends within a letter or two.  The words around a hit tell quotation
from abuse: hits within quotation marks count apart.  A logistic model turns
the counts into a score.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejado.llm.common import join_side, stored, with_library

NOT_LETTER = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_SHARE = 0.9          # of a term's documents that are toxic
MIN_SUPPORT = 0.01       # of the toxic documents that use a term; bounds the lexicon
STEM_LETTERS = range(4, 9)
MIN_STEM_WORDS = 8       # different words that must share a beginning
MAX_FIT_ROWS = 20_000    # labelled documents on which the logistic model is fitted
FUZZY_LETTERS = 5        # shorter terms must match exactly
WINDOW_WORDS = 8
FEATURES = ["plain", "quoted", "misspelled", "misspelled_quoted", "crowded"]
TOKEN = regex.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+|[\"“”„«»]")
QUOTES = frozenset('"“”„«»')


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Terms of toxic documents from ``labelled`` (``text, toxic``); a final ``*`` marks a beginning of words.

    A word needs ``MIN_SUPPORT`` of the toxic documents, so the lexicon can
    hold no more than ``1 / MIN_SUPPORT`` times the words of a document.
    """
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), NOT_LETTER))).alias("word"))
    counts = stored(words.filter("word <> ''").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")), "toxicity")
    least = max(3.0, MIN_SUPPORT * (labelled.agg(F.sum("toxic")).first()[0] or 0))
    good = (F.col("toxic") >= least) & (F.col("toxic") >= MIN_SHARE * F.col("n"))
    stems = (counts.select("toxic", "n", "word", F.explode(F.array(*map(F.lit, STEM_LETTERS))).alias("size"))
             .filter("length(word) > size").groupBy(F.expr("left(word, size)").alias("stem"))
             .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"))
             .filter(good & (F.col("words") >= MIN_STEM_WORDS)))
    chosen: list[str] = []
    for (stem,) in sorted(stems.select("stem").collect()):
        if not chosen or not stem.startswith(chosen[-1]):
            chosen.append(stem)
    whole = [w for (w,) in counts.filter(good).select("word").collect()]
    # Words with a learned beginning stay, so that misspellings of their ends are found too.
    return sorted([f"{s}*" for s in chosen] + whole)


class Lexicon:
    """A trie of terms, searched with one edit allowed."""

    def __init__(self, terms: tuple[str, ...]):
        self.stems = tuple(t[:-1] for t in terms if t.endswith("*"))
        self.words = frozenset(t for t in terms if not t.endswith("*"))
        self.trie: dict = {}
        self.halves: dict[int, set[tuple[int, str]]] = {}  # by the length of words to compare
        for term in self.words:
            if len(term) >= FUZZY_LETTERS:
                node = self.trie
                for letter in term:
                    node = node.setdefault(letter, {})
                node[""] = term
                # With one edit, either the first or the last half of a term is unharmed.
                half = len(term) // 2
                for size in range(len(term) - 1, len(term) + 2):
                    self.halves.setdefault(size, set()).update({(0, term[:half]), (half - len(term), term[half:])})
        self.stem_halves: set[tuple[int, str]] = set()
        for stem in self.stems:
            if len(stem) >= FUZZY_LETTERS:
                node = self.trie
                for letter in stem:
                    node = node.setdefault(letter, {})
                node["*"] = stem
                half = len(stem) // 2
                self.stem_halves |= {(0, stem[:half]), *((half + shift, stem[half:]) for shift in (-1, 0, 1))}
        self.stem_parts = sorted({(start, len(half)) for start, half in self.stem_halves})
        self.parts = {size: sorted({(start, len(half)) for start, half in halves})
                      for size, halves in self.halves.items()}
        self.known: dict[str, int] = {}

    def near(self, word: str) -> bool:
        """Whether a term is one edit away: a letter changed, added or dropped.

        In a beginning of words the edit must lie before its last letter, or
        every word that shares the letters before that one would be a hit.
        """
        halves = self.halves.get(len(word), ())
        if not any((start, word[start:][:size]) in halves for start, size in self.parts.get(len(word), ())) \
                and not any((start, word[start:start + size]) in self.stem_halves for start, size in self.stem_parts):
            return False
        size = len(word)

        def rest_matches(node: dict | None, at: int) -> bool:
            """The state after the one allowed edit: only the rest of the word itself leads on."""
            while node is not None and at < size:
                node, at = node.get(word[at]), at + 1
                if node is not None and "*" in node:
                    return True
            return node is not None and "" in node

        node, at = self.trie, 0
        while node is not None:
            if at < size and rest_matches(node, at + 1):  # a letter too many
                return True
            for letter, child in node.items():
                if letter not in ("", "*") and (rest_matches(child, at) or at < size and rest_matches(child, at + 1)):
                    return True
            node, at = (node.get(word[at]), at + 1) if at < size else (None, at)
        return False

    def kind(self, word: str) -> int:
        """2 for a term, 1 for a misspelled one, else 0."""
        if word not in self.known:
            if len(self.known) > 500_000:
                self.known.clear()
            self.known[word] = 2 if word in self.words or word.startswith(self.stems) else int(self.near(word))
        return self.known[word]

    def features(self, text: str) -> list[float]:
        """Log counts of hits by kind, plain and quoted, and of hits with another close by."""
        tokens = TOKEN.findall(text.lower())
        kinds = list(map(self.kind, tokens))
        counts = [0.0] * len(FEATURES)
        previous = None
        for at in (np.flatnonzero(kinds) if any(kinds) else ()):
            before = sum(t in QUOTES for t in tokens[max(0, at - WINDOW_WORDS):at])
            after = sum(t in QUOTES for t in tokens[at + 1:at + 1 + WINDOW_WORDS])
            quoted = before % 2 == 1 and after > 0
            counts[(0 if kinds[at] == 2 else 2) + quoted] += 1
            counts[4] += previous is not None and at - previous <= WINDOW_WORDS
            previous = at
        return np.log1p(counts).tolist()


@lru_cache(maxsize=2)
def _lexicon(terms: tuple[str, ...]) -> Lexicon:
    return Lexicon(terms)


def fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
        weights += np.clip(step, -5, 5)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                   toxic: str = "toxic") -> DataFrame:
    """Toxicity of every row of ``docs``: ``id, score`` (0 to 1; higher is likelier toxic).

    ``labels`` (``id_column``, ``toxic`` 0 or 1) gives the documents to learn
    from; null labels are ignored.  The lexicon is counted over all of them,
    the logistic model is fitted on at most ``MAX_FIT_ROWS``, chosen by hash.
    A null text scores as an empty one.  Without labels every score is 0.5.
    """
    spark = with_library(docs.sparkSession)
    known = stored(labels.filter(labels[toxic].isNotNull() & labels[id_column].isNotNull())
                   .groupBy(labels[id_column].alias("id")).agg(F.max(labels[toxic]).cast("int").alias("toxic")), "toxicity")
    texts = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    labelled = texts.join(join_side(known, 24), "id").select("id", "text", "toxic")
    terms = spark.sparkContext.broadcast(tuple(learn_lexicon(labelled)))

    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = _lexicon(terms.value)
        for batch in batches:
            yield pd.Series([lexicon.features(t) for t in batch], dtype=object)

    features = F.pandas_udf(features, "array<double>")
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(MAX_FIT_ROWS)
    rows = (texts.join(join_side(stored(chosen, "toxicity"), 24), "id")
            .select("toxic", features("text").alias("x")).toArrow().to_pydict())
    weights = fit_weights(np.array(rows["x"], float).reshape(-1, len(FEATURES)), np.array(rows["toxic"], float))
    x = F.col("x")
    logit = F.lit(float(weights[-1]))
    for i, weight in enumerate(weights[:-1]):
        logit = logit + x[i] * F.lit(float(weight))
    return texts.select("id", features("text").alias("x")).select("id", (1 / (1 + F.exp(-logit))).alias("score"))
