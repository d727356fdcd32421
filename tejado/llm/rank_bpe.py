"""Byte-level byte-pair encoding with a file of token ranks.

Each word starts as its single bytes, and the two neighbours whose joined
bytes have the lowest rank are merged, leftmost first, until no two have
one.  A segment tree over the byte positions holds the rank of the pair that
starts at each of them, so its root names the next merge.  A merge touches
three leaves (the place it closes, the pair at the merged part and the pair
before it), and each costs one walk to the root: a word of n bytes takes
about n log n steps.  The trees of many words are worked on side by side.
"""

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tejado.llm.pretokens import words_by_part

# Memory for the words whose tokens a Python worker remembers, and about what an entry needs besides its characters.
REMEMBERED_BYTES = 128 * 1024 * 1024
ENTRY_BYTES = 200
# Characters of text encoded together, and byte positions of words merged together.
PORTION_CHARS = 2_000_000
PORTION_POSITIONS = 1 << 20
# Bytes from which a word is merged by itself.
LONG_WORD = 1024
NO_PAIR = np.int64((1 << 63) - 1)


class MergeTable:
    """Which tokens join to which, from a file in the format of the ``tiktoken`` library."""

    def __init__(self, vocabulary: bytes):
        lines = (line.split() for line in vocabulary.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        rank_of = self.ranks.get
        joins = sorted((left << 32 | right, rank) for token, rank in self.ranks.items() for cut in range(1, len(token))
                       if (left := rank_of(token[:cut])) is not None and (right := rank_of(token[cut:])) is not None)
        self.pairs = np.array([pair for pair, _ in joins] + [NO_PAIR], np.int64)
        self.joined = np.array([rank for _, rank in joins] + [0], np.int64)

    def pair_values(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, bits: int) -> np.ndarray:
        """Rank of each two neighbours and the place of the first, as one number that orders by both."""
        wanted = left << 32 | right
        found = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[found] == wanted, self.joined[found] << bits | place, NO_PAIR)

    def merge(self, words: list[bytes], bits: int) -> list[np.ndarray]:
        """Tokens of each word of at most ``2**bits`` bytes."""
        width = 1 << bits
        sizes = np.fromiter(map(len, words), np.int64, len(words))[:, None]
        places = np.arange(width)
        alive = places < sizes
        parts = self.single[np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)]
        # Start of the part after and before the one at each place.
        after, before = np.tile(places + 1, (len(words), 1)), np.tile(np.arange(-1, width), (len(words), 1))
        tree = np.full((len(words), 2 * width), NO_PAIR)
        tree[:, width:-1] = np.where(alive[:, 1:], self.pair_values(parts[:, :-1], parts[:, 1:], places[:-1], bits), NO_PAIR)
        for level in reversed(range(bits)):
            nodes = tree[:, 2 << level:4 << level]
            tree[:, 1 << level:2 << level] = np.minimum(nodes[:, ::2], nodes[:, 1::2])

        def update(row: np.ndarray, place: np.ndarray, value: np.ndarray | np.int64) -> None:
            node = place + width
            tree[row, node] = value
            for _ in range(bits):
                value = np.minimum(value, tree[row, node ^ 1])
                node = node >> 1
                tree[row, node] = value

        row = np.arange(len(words))
        while len(row := row[tree[row, 1] != NO_PAIR]):
            lowest = tree[row, 1]
            left = lowest & width - 1
            right = after[row, left]
            end = after[row, right]
            parts[row, left] = lowest >> bits
            alive[row, right] = False
            after[row, left] = end
            before[row, end] = left
            update(row, right, NO_PAIR)
            inside = end < sizes[row, 0]
            following = parts[row, np.where(inside, end, 0)]
            update(row, left, np.where(inside, self.pair_values(parts[row, left], following, left, bits), NO_PAIR))
            inner = left > 0
            rows, second = row[inner], left[inner]
            first = before[rows, second]
            update(rows, first, self.pair_values(parts[rows, first], parts[rows, second], first, bits))
        return np.split(parts[alive].astype("<u4"), np.cumsum(alive.sum(axis=1))[:-1])


    def merge_long(self, word: bytes) -> np.ndarray:
        """The same for one long word, step by step: side by side, it would wait for each of its merges alone."""
        size, bits = len(word), len(word).bit_length()
        after, before = array("q", range(1, size + 1)), array("q", range(-1, size))
        no_pair = int(NO_PAIR)

        def pair_at(start: int) -> int:
            second = after[start]
            rank = self.ranks.get(word[start:after[second]]) if second < size else None
            return no_pair if rank is None else rank << bits | start

        tree = array("q", [no_pair]) * size + array("q", map(pair_at, range(size)))
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (lowest := tree[1]) != no_pair:
            left = lowest & (1 << bits) - 1
            right = after[left]
            end = after[left] = after[right]
            before[end] = left
            for place in (right, left, before[left]) if left else (right, left):
                pair = no_pair if place == right else pair_at(place)
                node = size + place
                while tree[node] != pair:
                    tree[node] = pair
                    if node > 1:
                        pair = min(pair, tree[node ^ 1])
                        node >>= 1
        starts = [0]
        while after[starts[-1]] < size:
            starts.append(after[starts[-1]])
        return np.array([self.ranks[word[start:after[start]]] for start in starts], "<u4")


class RankCodec:
    """Encode and decode texts, remembering the tokens of words.

    When the words fill half of their memory they become the older half, and
    the former older half is forgotten, but for the words met since.
    """

    def __init__(self, vocabulary: bytes):
        self.table = MergeTable(vocabulary)
        self.bytes_of = {rank: token for token, rank in self.table.ranks.items()}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def _remember(self, word: str, packed: bytes) -> None:
        self.words[word] = packed
        self.held += len(word) + len(packed) + ENTRY_BYTES

    def learn(self, words: set[str]) -> None:
        """Work out the tokens of all ``words`` not remembered yet."""
        if self.held > REMEMBERED_BYTES // 2:
            self.words, self.older, self.held = {}, self.words, 0
        by_width: dict[int, list[str]] = {}
        for word in words - self.words.keys():
            if packed := self.older.get(word):
                self._remember(word, packed)
            elif (rank := self.table.ranks.get(raw := word.encode())) is not None:
                self._remember(word, rank.to_bytes(4, "little"))
            elif len(raw) > LONG_WORD:
                self._remember(word, self.table.merge_long(raw).tobytes())
            else:
                by_width.setdefault(max(3, (len(raw) - 1).bit_length()), []).append(word)
        for bits, alike in by_width.items():
            step = max(1, PORTION_POSITIONS >> bits)
            for first in range(0, len(alike), step):
                few = alike[first:first + step]
                for word, tokens in zip(few, self.table.merge([w.encode() for w in few], bits)):
                    self._remember(word, tokens.tobytes())

    def _encode_part(self, texts: list[list[str]]) -> list[bytes]:
        self.learn(set(chain.from_iterable(texts)))
        return [b"".join(map(self.words.__getitem__, words)) for words in texts]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Tokens of each text as little-endian unsigned 32-bit integers."""
        packed: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for at, text in enumerate(texts):
            for words in words_by_part(text or ""):
                waiting.append((at, words))
                size += sum(map(len, words))
                if size > PORTION_CHARS:
                    self._flush(waiting, packed)
                    waiting, size = [], 0
        self._flush(waiting, packed)
        return list(map(b"".join, packed))

    def _flush(self, waiting: list[tuple[int, list[str]]], packed: list[list[bytes]]) -> None:
        for (at, _), tokens in zip(waiting, self._encode_part([words for _, words in waiting])):
            packed[at].append(tokens)

    def decode(self, packed: bytes | None) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


@lru_cache(maxsize=1)
def _codec(vocabulary: bytes) -> RankCodec:
    """The worker's codec, with the words that earlier tasks met."""
    return RankCodec(vocabulary)


def codec_functions(spark: SparkSession, ranks_path: str) -> tuple[Callable, Callable, Callable]:
    """Column functions for one file of ranks: ``encode(text)``, ``decode(tokens)`` and ``encode_and_decode(text)``.

    Tokens are packed as little-endian unsigned 32-bit integers and decode to
    bytes.  The third function returns both, ``tokens`` and ``decoded``, from
    one Python worker.  There are no special tokens: their names in a text
    are ordinary text.  Null and empty texts have no tokens.  The file is read
    where the job starts and sent to the executors; a vocabulary has a fixed
    size.
    """
    with open(ranks_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared.value)
        for texts in batches:
            yield pd.Series(codec.encode(texts.tolist()), dtype=object)

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared.value)
        for packed in batches:
            yield pd.Series(list(map(codec.decode, packed)), dtype=object)

    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(shared.value)
        for texts in batches:
            tokens = codec.encode(texts.tolist())
            yield pd.DataFrame({"tokens": tokens, "decoded": list(map(codec.decode, tokens))}, dtype=object)

    return (F.pandas_udf(encode, "binary"), F.pandas_udf(decode, "binary"),
            F.pandas_udf(both, "tokens binary, decoded binary"))
