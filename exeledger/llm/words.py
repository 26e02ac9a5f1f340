"""Words of a text: column expressions, and vectorised hashes for code that runs in Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
TO_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK = 1 << 16


def count_words(text: Column) -> Column:
    """The number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def list_words(text: Column) -> Column:
    """The words in order, an empty array for null."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    return F.coalesce(words, F.array().cast("array<string>"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` worked out once a row.

    A column that a lambda function refers to is otherwise worked out again for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    steps = np.full(_CHUNK, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(_BASE_INVERSE)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word of `text`, in order, after lower-casing A-Z."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(TO_LOWER)
    hashes, at = [], 0
    while at < len(data):
        # Cut long texts at white space, so memory stays small; a longer word is taken whole.
        end = min(len(data), at + _CHUNK - 1)
        while end < len(data) and not _IS_SPACE[data[end]]:
            end += 1
        hashes.append(_chunk_hashes(np.frombuffer(data, np.uint8, end - at, at)))
        at = end
    return np.concatenate(hashes) if hashes else np.empty(0, np.uint64)


def _chunk_hashes(codes: np.ndarray) -> np.ndarray:
    powers, inverses = _POWERS, _INVERSES
    if len(codes) >= _CHUNK:
        exponent = np.arange(len(codes) // _CHUNK + 1, dtype=object)
        powers, inverses = (
            np.concatenate([table * np.uint64(pow(base, int(e) * _CHUNK, 1 << 64)) for e in exponent])
            for table, base in ((_POWERS, _BASE), (_INVERSES, _BASE_INVERSE))
        )
    space = np.concatenate(([True], _IS_SPACE[codes], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A polynomial over the bytes up to each place; the difference of two, shifted to
    # the word's start, depends on the word alone.
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct hashes of `width` consecutive words, sorted.

    Fewer words than `width` form one shingle; no word, none.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i : i + n]
    return np.unique(mix(total))
