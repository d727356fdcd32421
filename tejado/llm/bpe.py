"""Byte-pair encoding by guess and check.

The longest known token at each place is a good guess at how a word splits.
A split is the true one exactly when every two neighbouring tokens are: that
is, when merging the bytes of the two on their own gives the same two tokens
back.  Most pairs repeat, so a pair is merged once and then remembered, and
the pairs of all new words are checked together against those already
known.  Only words with a failing pair go through the merges one by one.
"""

import json
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tejado.llm.pretokens import split_words

# Memory for the words and pairs that a Python worker remembers before it starts anew, and about what a word needs
# besides its characters.
REMEMBERED_BYTES = 96 * 1024 * 1024
WORD_BYTES = 200
# Bytes from which a word's merges are kept in a queue.
LONG_WORD = 200
# Characters encoded together.
PORTION_CHARS = 2_000_000
# Stands for the missing neighbour of a word's only token.
NOTHING = (1 << 32) - 1


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def _packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _portions(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about ``PORTION_CHARS`` characters; a longer text is a run of its own."""
    few, size = [], 0
    for text in texts:
        if few and size + len(text) > PORTION_CHARS:
            yield few
            few, size = [], 0
        few.append(text)
        size += len(text)
    if few:
        yield few


class PairCodec:
    """Encode and decode with a byte-level vocabulary file of the ``tokenizers`` library."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = byte_alphabet()

        def as_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        model = spec["model"]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in added}
        self.added = added
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.longest = max(map(len, self.ids))
        self.bytes_of = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in added.items()}
        self.split_added = regex.compile(
            "(" + "|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True)) + ")") if added else None
        self.forget()

    def forget(self) -> None:
        """Start anew with no words or pairs remembered."""
        self.good = np.empty(0, np.int64)  # sorted keys of pairs known to stay apart
        self.bad = np.empty(0, np.int64)
        self.words = {t: _packed([i]) for t, i in self.added.items()}
        self.held = 0

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding: join the neighbours of lowest rank, leftmost first, until none can be joined."""
        if len(word) > LONG_WORD:
            return self.merge_long(word)
        rank, never = self.ranks.get, len(self.ranks)
        parts = [word[i:i + 1] for i in range(len(word))]
        waiting = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while waiting and (lowest := min(waiting)) < never:
            at = waiting.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del waiting[at]
            if at:
                waiting[at - 1] = rank((parts[at - 1], parts[at]), never)
            if at < len(waiting):
                waiting[at] = rank((parts[at], parts[at + 1]), never)
        return [self.ids[p] for p in parts]

    def merge_long(self, word: bytes) -> list[int]:
        """The same with a queue, whose time hardly more than doubles with twice the length."""
        parts: list[bytes | None] = [word[i:i + 1] for i in range(len(word))]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue = [(self.ranks[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapify(queue)
        while queue:
            _, left, a, b = heappop(queue)
            right = after[left]
            if parts[left] != a or right == len(parts) or parts[right] != b:
                continue  # one of the two was joined with another part meanwhile
            parts[left], parts[right] = a + b, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            for first, second in ((before[left], left), (left, after[left])):
                if first >= 0 and second < len(parts) and (pair := (parts[first], parts[second])) in self.ranks:
                    heappush(queue, (self.ranks[pair], first, *pair))
        return [self.ids[p] for p in parts if p is not None]

    def guess(self, word: bytes) -> list[int]:
        """Longest known token at each place."""
        out, at, end = [], 0, len(word)
        while at < end:
            stop = min(end, at + self.longest)
            while word[at:stop] not in self.ids:
                stop -= 1
            out.append(self.ids[word[at:stop]])
            at = stop
        return out

    def learn(self, words: list[str]) -> None:
        """Encode words and remember their tokens."""
        raw = [w.encode() for w in words]
        guesses = [self.guess(w) for w in raw]
        # A word of one token is checked as a pair with nothing.
        left = np.fromiter(chain.from_iterable(g[:-1] or g for g in guesses), np.int64)
        right = np.fromiter(chain.from_iterable(g[1:] or (NOTHING,) for g in guesses), np.int64)
        owner = np.repeat(np.arange(len(words)), [max(1, len(g) - 1) for g in guesses])
        keys = left << 32 | right
        seen = np.union1d(self.good, self.bad)
        new = np.setdiff1d(keys, seen)
        holds = np.fromiter((self.pair_holds(int(k) >> 32, int(k) & NOTHING) for k in new), bool, len(new))
        self.good = np.union1d(self.good, new[holds])
        self.bad = np.union1d(self.bad, new[~holds])
        for i in np.unique(owner[np.isin(keys, self.bad)]):
            guesses[i] = self.merge(raw[i])
        packed = list(map(_packed, guesses))
        self.words.update(zip(words, packed))
        self.held += sum(map(len, words)) + sum(map(len, packed)) + WORD_BYTES * len(words)

    def pair_holds(self, left: int, right: int) -> bool:
        """Whether the bytes of the two tokens, merged on their own, give the same tokens."""
        pair = [left] if right == NOTHING else [left, right]
        return self.merge(b"".join(map(self.bytes_of.__getitem__, pair))) == pair

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        for few in _portions(texts):
            pieces = [self.split_added.split(t) if self.split_added else [t] for t in few]
            split = [[[p] if p in self.added else split_words(p) for p in parts] for parts in pieces]
            if self.held + self.good.nbytes + self.bad.nbytes > REMEMBERED_BYTES:
                self.forget()
            words = dict.fromkeys(chain.from_iterable(chain.from_iterable(split)))
            if new := [w for w in words if w not in self.words]:
                self.learn(new)
            for parts in split:
                yield b"".join(map(self.words.__getitem__, chain.from_iterable(parts)))

    def decode(self, ids: bytes) -> str:
        """Text of packed token ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=1)
def _codec(vocabulary: str) -> PairCodec:
    """The worker's codec, with what earlier tasks taught it."""
    return PairCodec(vocabulary)


def codec_functions(spark: SparkSession, vocabulary_path: str) -> tuple[Callable, Callable, Callable]:
    """Column functions for one vocabulary file: ``encode(text)``, ``decode(tokens)`` and ``encode_and_decode(text)``.

    The file is read once where the job starts and sent to the executors; a
    vocabulary has a fixed size.  Tokens are packed as little-endian unsigned
    32-bit integers.  The third function returns both, ``tokens`` and
    ``decoded``, from one Python worker.  Special tokens written out in a text become those
    tokens.  Null and empty texts have no tokens; no tokens decode to an
    empty text.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared.value)
        for texts in batches:
            yield pd.Series(list(codec.encode([t or "" for t in texts])), dtype=object)

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared.value)
        for packed in batches:
            yield pd.Series([codec.decode(p or b"") for p in packed], dtype=object)

    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(shared.value)
        for texts in batches:
            tokens = list(codec.encode([t or "" for t in texts]))
            yield pd.DataFrame({"tokens": tokens, "decoded": list(map(codec.decode, tokens))}, dtype=object)

    return (F.pandas_udf(encode, "binary"), F.pandas_udf(decode, "string"),
            F.pandas_udf(both, "tokens binary, decoded string"))
