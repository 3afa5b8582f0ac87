"""Words and word shingles of whole columns of text, as 64-bit hashes.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  The hashes are the same in every
process.  All work is done on the Arrow buffer of the column, in blocks of a
few megabytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, stream: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers; another ``stream`` gives others."""
    start = np.uint64(stream * 1_000_003 + 1)
    return mixed((np.arange(n, dtype=np.uint64) + start) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A number for each byte of a word, and 0 for the bytes between words.
SPACED = seeds(256)
SPACED[65:91] = SPACED[97:123]
SPACED[_SPACE] = 0
#: The same, with every ASCII character that is no letter or digit between words.
PLAIN = np.where([i > 127 or chr(i).isalnum() for i in range(256)], SPACED, np.uint64(0))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text, with the end; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def _hashes(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of every word of a block; a word never runs on over one of ``starts``."""
    codes = table[data]
    solid = codes != 0
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    starts = starts[starts < len(data)]
    first[starts] = solid[starts]
    at = np.flatnonzero(first)
    if not len(at):
        return np.zeros(0, np.uint64), at
    codes, solid = codes[at[0] :], solid[at[0] :]
    within = np.arange(at[0], len(data)) - np.repeat(at, np.diff(at, append=len(data)))
    powers = np.cumprod(np.full(int(within[solid].max()) + 1, _BASE))
    np.minimum(within, len(powers) - 1, out=within)
    return mixed(np.add.reduceat(codes * powers[within], at - at[0])), at


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """Cut a long text behind a space, near every BLOCK_BYTES bytes."""
    while len(data) > BLOCK_BYTES:
        cut = next(
            (
                lo + int(gap[0]) + 1
                for lo in range(BLOCK_BYTES, len(data), BLOCK_BYTES)
                if len(gap := np.flatnonzero(_SPACE[data[lo : lo + BLOCK_BYTES]]))
            ),
            len(data),
        )
        yield data[:cut]
        data = data[cut:]
    yield data


def hashed_words(column: pa.Array, table: np.ndarray = SPACED) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(lo, hi, words, bounds)`` for successive runs of texts ``lo`` to ``hi``.

    ``words[bounds[i]:bounds[i + 1]]`` are the word hashes of text ``lo + i``, in order.
    ``table`` says which bytes stand between words.
    """
    data, offsets = utf8(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + BLOCK_BYTES, "right")) - 1)
        block = data[offsets[lo] : offsets[hi]]
        if hi == lo + 1:
            words = np.concatenate([_hashes(x, np.zeros(1, np.int64), table)[0] for x in _pieces(block)])
            yield lo, hi, words, np.array([0, len(words)])
        else:
            starts = offsets[lo : hi + 1] - offsets[lo]
            words, at = _hashes(block, starts, table)
            yield lo, hi, words, np.searchsorted(at, starts)
        lo = hi


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and their bounds.

    A text with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    n, counts = len(words), np.diff(bounds)
    end, start = np.repeat(bounds[1:], counts), np.repeat(bounds[:-1], counts)
    at, total = np.arange(n), np.zeros(n, np.uint64)
    for k, factor in enumerate(seeds(size, 1)):
        if k < n:
            total[: n - k] += np.where(at[k:] < end[: n - k], words[k:] * factor, np.uint64(0))
    keep = (at + size <= end) | (at == start)
    made = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mixed(total[keep]), np.concatenate([[0], np.cumsum(made)])
