"""Split text into the words that byte-pair vocabularies encode one by one."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import regex
from tokenizers import Regex, pre_tokenizers

# Contractions, words, numbers, other signs and white space, each with its leading space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters after which a long text is cut at the next place that no word crosses.
PART_CHARS = 1_000_000

_find_words = regex.compile(PATTERN).findall
_word_border = regex.compile(r"(?<=\S)(?= \S)")


@lru_cache(maxsize=1)
def _recent_letters() -> frozenset[str]:
    """Letters and digits that the ``regex`` module knows but this Python's Unicode tables don't."""
    characters = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", characters) if unicodedata.category(c) == "Cn")


@lru_cache(maxsize=1)
def _library_split() -> pre_tokenizers.PreTokenizer:
    return pre_tokenizers.Split(Regex(PATTERN), "isolated")


def split_words(text: str) -> list[str]:
    """All words of ``text`` in order, white space included."""
    if text.isascii() or _recent_letters().isdisjoint(text):
        return _find_words(text)
    # The tokenizer libraries follow an older Unicode version, in which such characters are no letters yet.
    return [word for word, _ in _library_split().pre_tokenize_str(text)]


def words_by_part(text: str) -> Iterator[list[str]]:
    """All words of ``text`` in order, white space included, as one list for each part of bounded length.

    A stretch without a single space between two other characters stays whole.
    """
    start = 0
    while len(text) - start > PART_CHARS:
        border = _word_border.search(text, start + PART_CHARS)
        if border is None:
            break
        yield split_words(text[start:border.start()])
        start = border.start()
    yield split_words(text[start:])
