"""Periodic runs and rank-based encoding, against plain versions on texts made up here."""

import base64
import os
import random
import struct

import pytest

from tejado.llm.common import with_library
from tejado.llm.periodic_runs import collapse_runs
from tejado.llm.pretokens import PATTERN
from tejado.llm.rank_bpe import codec_functions


def plain_runs(words):
    """Every run by trying each period at each place, and the words that stay."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(12, 2 * period):
                runs.setdefault((start, length), period)
            start = end + 1
    dropped = {i for (start, length), period in runs.items() for i in range(start + period, start + length)}
    return sorted((s, n, p) for (s, n), p in runs.items()), " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_match_plain_search(spark):
    pick = random.Random(3)
    texts = [None, "", " \t\n", "one", "a " * 500, "a b " * 300 + "c", "x y " * 12, "á é í " * 9]
    for size in [11, 12, 13, 25, 60, 200] * 12:
        words = [pick.choice("abcdefgh"[:pick.choice((2, 3, 8))]) for _ in range(size)]
        start, period = pick.randrange(size), pick.randint(1, size // 3)
        texts.append(" ".join(words[i] if i < start else words[start + (i - start) % period] for i in range(size)))
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(3, "one", 0), (None, "b " * 12, 0)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert len(got) == len(rows)
    by_id = {i: t for i, t, _ in rows}
    for row in got:
        words = [w for w in (by_id[row.id] or "").encode().split()]
        runs, collapsed = plain_runs([w.decode() for w in words])
        assert (row.n_words, [tuple(r) for r in row.runs], row.collapsed) == (len(words), runs, collapsed)


def test_runs_of_no_documents(documents):
    assert collapse_runs(documents([])).collect() == []


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_rank_tokens_match_the_library(spark, documents, ranks_path):
    import tiktoken

    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(7)
    # Among them are characters that are letters only in Unicode versions after the library's.
    alphabets = ["the ing er", " \t\n\r\x0b\x85　", "'sdmretvl ", "漢字かな한국어ÄÖßéñ", "0123456789٣४", "!?.,-—…😀‍\U00010940՘", "\x00\x1c\x7f"]
    texts = [None, "", " ", "<|endoftext|>", "ab" * 3000, "é" * 1500, "\n" * 2000, "word " * 250_000]
    texts += ["".join(pick.choice(pick.choice(alphabets)) for _ in range(pick.randint(1, 80))) for _ in range(3000)]
    encode, decode, both = codec_functions(with_library(spark), ranks_path)
    table = documents(list(enumerate(texts)))
    got = table.select("doc_id", encode("text").alias("ids"), both("text").alias("both")).withColumn("back", decode("ids")).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.ids == row.both.tokens == struct.pack(f"<{len(ids)}I", *ids)
        assert row.back == row.both.decoded == text.encode()
    assert documents([]).select(both("text")).collect() == []
