"""Reject documents by simple text rules and by the perplexity of a character model.

The model is a modified Kneser-Ney model of five characters for each
language, counted over all documents with Spark.  It is kept as sorted hash
arrays, which workers search for whole portions of text at a time.  A
document whose bits per character lie far outside its language's usual band,
above (noise) or below (boilerplate, repetition), is rejected.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tejado.llm.common import join_side, row_key, stored, with_library

ORDER = 5
CODE_BITS = 12
# Hash values of one order and language; they bound a model's size.
SLOT_BITS = 22
PORTION_CHARS = 1_000_000
# Texts that a Python worker holds at once.
WORKER_BYTES = 8 * 1024 * 1024
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# How far beyond its quartiles a language's band reaches, in distances between them.
BAND_WIDTH = 7.0

RULES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_rules(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated runs of three."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        count = Counter(runs)
        again = np.fromiter((count[r] > 1 for r in runs), bool, len(runs))
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:len(runs) + shift] |= again
        repeated = int(covered.sum())
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def _fold_table() -> np.ndarray:
    """Code of each character below U+10000: digits are one, white space is one, the rest fold into 12 bits."""
    codes = np.arange(1 << 16)
    folded = np.where(codes < 128, codes, 128 + codes % ((1 << CODE_BITS) - 128))
    folded[48:58] = 48
    folded[[ord(c) for c in SPACES]] = 32
    return folded.astype(np.int64)


FOLD = _fold_table()


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-gram ending at each character of all texts, and the number of characters of each text.

    Before a text stand code-0 characters, so no n-gram crosses texts.
    """
    start = "\0" * (ORDER - 1)
    points = np.frombuffer((start + start.join(texts)).encode("utf-32-le"), "<u4")
    codes = FOLD[points & 0xFFFF]
    keys = codes[ORDER - 1:].copy()
    for back in range(1, ORDER):
        keys |= codes[ORDER - 1 - back:len(codes) - back] << (CODE_BITS * back)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + ORDER - 1) - (ORDER - 1)
    inside = np.ones(len(keys), bool)
    for gap in range(ORDER - 1):
        inside[ends[:-1] + gap] = False
    return keys[inside], lengths


def _portions(texts: list[str], langs: list[str]) -> Iterator[tuple[str, list[int]]]:
    """Row numbers of one language, about ``PORTION_CHARS`` characters at a time."""
    few: list[int] = []
    size = 0
    for i in sorted(range(len(texts)), key=langs.__getitem__):
        if few and (langs[i] != langs[few[0]] or size + len(texts[i]) > PORTION_CHARS):
            yield langs[few[0]], few
            few, size = [], 0
        few.append(i)
        size += len(texts[i])
    if few:
        yield langs[few[0]], few


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, langs = batch["text"].tolist(), batch["lang"].tolist()
        for lang, rows in _portions(texts, langs):
            keys, counts = np.unique(_grams([texts[i] for i in rows])[0], return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": keys, "n": counts})


def gram_counts(docs: DataFrame) -> DataFrame:
    """``lang, gram, n``: how often each run of five characters occurs, over all texts (``text, lang``)."""
    return (docs.mapInPandas(_count_grams, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _discounted(grams: DataFrame, trust_single: bool) -> DataFrame:
    """Add ``found``, the discounted count over the context's total, and ``back``, the weight left to shorter runs.

    Without ``trust_single`` a run counted once has no weight of its own, so
    that noise isn't likely merely because the model has read it.
    """
    seen = grams.groupBy("lang").agg(*[F.sum((F.col("n") == k).cast("double")).alias(f"n{k}") for k in (1, 2, 3, 4)])
    y = F.try_divide("n1", F.col("n1") + 2 * F.col("n2"))
    # Where a small text lacks the counts to estimate from, the discount is half of its upper bound.
    amounts = stored(seen.select("lang", *[
        F.greatest(F.lit(0.0), F.least(F.lit(float(k)), F.coalesce(
            k - (k + 1) * y * F.try_divide(f"n{k + 1}", F.col(f"n{k}")), F.lit(k / 2)))).alias(f"d{k}") for k in (1, 2, 3)]), "quality")
    context = Window.partitionBy("lang", "context")
    discount = F.when(F.col("n") == 1, F.col("d1") if trust_single else F.lit(1.0)).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    total = F.sum("n").over(context)
    return (grams.withColumn("context", F.shiftright("gram", CODE_BITS)).join(join_side(amounts, 96), "lang")
            .select("lang", "gram", "context", ((F.col("n") - discount) / total).alias("found"),
                    (F.sum(discount).over(context) / total).alias("back")))


# Two odd factors that spread the halves of a packed run of characters over the slots.
FACTORS = (0x5851F42D, 0x4C957F2D)
HALF = (1 << 30) - 1


def _slot(gram):
    """Hash of packed characters, for a column and for an array alike."""
    if isinstance(gram, np.ndarray):
        mixed = (gram & HALF) * FACTORS[0] + (gram >> 30) * FACTORS[1]
        return ((mixed >> 24) & ((1 << SLOT_BITS) - 1)).astype(np.int32)
    mixed = gram.bitwiseAND(F.lit(HALF)) * F.lit(FACTORS[0]) + F.shiftright(gram, 30) * F.lit(FACTORS[1])
    return F.shiftright(mixed, 24).bitwiseAND((1 << SLOT_BITS) - 1).cast("int")


def fit_language_models(docs: DataFrame) -> DataFrame:
    """Kneser-Ney model of each language in ``docs`` (``text, lang``), as ``lang, part, slot, value``.

    Part ``k`` holds the log probabilities of runs of k characters, part
    ``-k`` the logs of the weight that a context leaves to shorter runs, and
    part 0 that of a character never seen.  Only the longest runs are
    counted in the texts; a shorter run counts the different characters
    before it.  Runs that share a slot share their mean.
    """
    grams = stored(gram_counts(docs), "quality", WORKER_BYTES)
    orders = {ORDER: grams}
    for k in range(ORDER - 1, 0, -1):
        short = F.col("gram").bitwiseAND((1 << (CODE_BITS * k)) - 1)
        orders[k] = stored(orders[k + 1].groupBy("lang", short.alias("gram")).agg(F.count(F.lit(1)).alias("n")),
                           "quality")
    letters = orders[1].groupBy("lang").agg((1 / (F.count(F.lit(1)) + 1)).alias("p"))
    shorter = letters.select("lang", F.lit(0).cast("long").alias("gram"), "p")
    parts = [letters.select("lang", F.lit(0).alias("part"), F.lit(0).alias("slot"), F.log("p").alias("value"))]
    for k in range(1, ORDER + 1):
        known = shorter.select("lang", F.col("gram").alias("short"), F.col("p").alias("shorter"))
        short = F.col("gram").bitwiseAND((1 << (CODE_BITS * (k - 1))) - 1)
        now = stored(_discounted(orders[k], k < 3).withColumn("short", short).join(known, ["lang", "short"])
                     .select("lang", "gram", "context", "back", (F.col("found") + F.col("back") * F.col("shorter"))
                             .alias("p")), "quality")
        shorter = now.select("lang", "gram", "p")
        backs = now.groupBy("lang", "context").agg(F.max("back").alias("back")).filter("back > 0")
        parts += [now.select("lang", F.lit(k), _slot(F.col("gram")), F.log("p")),
                  backs.select("lang", F.lit(-k), _slot(F.col("context")), F.log("back"))]
    model = parts[0]
    for part in parts[1:]:
        model = model.union(part)
    return stored(model.groupBy("lang", "part", "slot").agg(F.avg("value").cast("float").alias("value")), "quality")


class HashModel:
    """One language's model as sorted hash arrays."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values(["part", "slot"])
        self.parts = {int(part): (group["slot"].to_numpy(np.int32), group["value"].to_numpy(np.float32))
                      for part, group in rows.groupby("part")}

    def spread(self) -> "SpreadModel":
        return SpreadModel(self.parts)


class SpreadModel:
    """A model laid out by slot while a worker reads its language, so that a search is one array read."""

    def __init__(self, parts: dict[int, tuple[np.ndarray, np.ndarray]]):
        self.parts = parts
        self.tables: dict[int, np.ndarray] = {}

    def _find(self, part: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if part not in self.tables:
            self.tables[part] = np.full(1 << SLOT_BITS, np.nan, np.float32)
            if part in self.parts:
                slots, values = self.parts[part]
                self.tables[part][slots] = values
        found = self.tables[part][_slot(grams)]
        return ~np.isnan(found), found

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Natural log probability of the last character of each packed run, backing off to shorter runs."""
        out = np.zeros(len(grams))
        left = np.arange(len(grams))
        for k in range(ORDER, 0, -1):
            short = grams[left] & ((1 << (CODE_BITS * k)) - 1)
            known, value = self._find(k, short)
            out[left[known]] += value[known]
            left, short = left[~known], short[~known]
            if not len(left):
                return out
            known, value = self._find(-k, short >> CODE_BITS)
            out[left[known]] += value[known]
        out[left] += self.parts[0][1][0]
        return out


def score_documents(docs: DataFrame, models: DataFrame) -> DataFrame:
    """Add the text rules and ``bits`` (mean bits per character; null without text) to ``docs`` (``text, lang``).

    Other columns pass through and the text is dropped.  A language's model
    has at most ``2 ** SLOT_BITS`` values for each part; each is sent on its
    own, and a worker holds only that of the language it is reading.
    """
    spark = docs.sparkSession
    shared = {}
    for (lang,) in models.select("lang").distinct().collect():
        own = models.filter(F.col("lang") == lang).select("part", "slot", "value")
        shared[lang] = spark.sparkContext.broadcast(HashModel(own.toArrow().to_pandas()))
    others = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, bits = batch["text"].tolist(), np.full(len(batch), np.nan)
            current, model = None, None
            for lang, rows in _portions(texts, batch["lang"].tolist()):
                grams, lengths = _grams([texts[i] for i in rows])
                if lang in shared and len(grams):
                    if lang != current:
                        current, model = lang, shared[lang].value.spread()
                    logs = np.concatenate([[0.0], np.cumsum(model.log_probabilities(grams))])
                    ends = np.cumsum(lengths)
                    with np.errstate(invalid="ignore"):
                        bits[rows] = (logs[ends - lengths] - logs[ends]) / lengths / np.log(2)
            rules = pd.DataFrame([text_rules(t) for t in texts], columns=[r.split()[0] for r in RULES.split(", ")],
                                 index=batch.index)
            yield pd.concat([batch[others], rules], axis=1).assign(bits=bits)

    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([*(f"{c} {types[c]}" for c in others), RULES, "bits double"])
    return docs.mapInPandas(score, schema).withColumn("bits", F.nanvl("bits", F.lit(None).cast("double")))


def assess(docs: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang",
           min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT,
           band_width: float = BAND_WIDTH) -> DataFrame:
    """Verdict on every row of ``docs``, stored.

    Returns ``id, key`` (hash of id, text and language), the text rules,
    ``base_failed`` (too few words, or too many in repeated runs of three),
    ``bits, low, high`` and ``kept``.  A language's band reaches
    ``band_width`` times the distance between the quartiles of ``bits``
    beyond them, over its documents that pass the text rules.

    A null text counts as empty and fails; a null language is a language of
    its own; repeated rows get the same verdict; an empty table gives an
    empty one.
    """
    with_library(docs.sparkSession)
    rows = docs.select(docs[id_column].alias("id"), row_key(docs, id_column, text, lang).alias("key"),
                       F.coalesce(docs[lang].cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(docs[text], F.lit("")).alias("text"))
    scored = score_documents(rows, fit_language_models(rows.select("text", "lang")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    scored = stored(scored.withColumn("base_failed", failed), "quality", WORKER_BYTES)
    passing = scored.filter("not base_failed").select("lang", "bits")
    # Copies have equal bits.  The band takes in its documents as they are and with each value counted once,
    # so that neither many copies nor what stands beside them fall out of it.
    every, once = [table.groupBy("lang").agg(F.percentile_approx("bits", [0.25, 0.75], 10_000).alias(name))
                   for name, table in (("every", passing), ("once", passing.distinct()))]
    reach = band_width * F.greatest(*[F.col(q)[1] - F.col(q)[0] for q in ("every", "once")])
    bands = stored(every.join(once, "lang").select(
        "lang", (F.least(F.col("every")[0], F.col("once")[0]) - reach).alias("low"),
        (F.greatest(F.col("every")[1], F.col("once")[1]) + reach).alias("high")), "quality")
    inside = F.coalesce(F.col("bits").between(F.col("low"), F.col("high")), F.lit(False))
    return stored(scored.join(join_side(bands, 64), "lang", "left")
                  .withColumn("kept", ~F.col("base_failed") & inside), "quality")


def keep_good(docs: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang",
              **options) -> DataFrame:
    """Rows of ``docs`` that pass, with their columns as they are."""
    verdicts = assess(docs, id_column, text, lang, **options)
    rejected = stored(verdicts.filter("not kept").select("key").distinct(), "quality")
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                         row_key(docs, id_column, text, lang).alias("key"))
    return packed.join(join_side(rejected, 16), "key", "left_anti").select("row.*")
