"""Adaptive range coder for blocks of token ids.

What followed last behind the same two ids (order 2) and behind the same one (order 1) predicts
the next id.  A first symbol says which prediction holds; its probabilities depend on how often both
have been right, which mixes the two.  An id that neither predicts is coded with the frequencies
of all ids so far (order 0).

A block is cut into up to ``LANES`` runs of equal length, which advance together, one id at a time, as NumPy
arrays.  The runs share one model that learns from all of them after every step; each has a code of its own.

Blocks are independent.  A block is stored as ``SHT2``, the number of ids and their CRC-32 (both 32 bits), the number
of words in the code of each run (16 bits), then these codes in 32-bit words, all little endian.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"SHT2"
HEADER = struct.Struct("<4sII")
#: Most runs of a block, and how many ids a run has at least where there are fewer runs.
LANES, LEAST = 2048, 256
IDS = 1 << 16
CONTEXTS = 1 << 20
#: By how much an id becomes likelier each time it is coded, and after how many steps frequencies are summed anew.
STEP, SUMMED = 16, 32
#: The range stays above 2^32; what is above goes out as a word.
WORD = np.uint64(32)

Places = slice | np.ndarray


class _Encoder:
    """Writes symbols of many runs; every call takes one for each of the runs ``at``."""

    def __init__(self, lanes: int, steps: int) -> None:
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, (1 << 64) - 1, np.uint64)
        self.words = np.zeros((2 * steps + 2, lanes), np.int64)
        self.size = np.zeros(lanes, np.int64)
        self.lanes = np.arange(lanes)

    def code(self, at: Places, total: np.ndarray | np.uint64, below: np.ndarray, above: np.ndarray) -> None:
        """Code symbols that take the frequencies from ``below`` to ``above`` out of ``total``."""
        part, before = self.range[at] // total, self.low[at]
        low, size = before + below * part, (above - below) * part
        lanes = self.lanes[at]
        if len(over := np.flatnonzero(low < before)):
            self.words[self.size[lanes[over]] - 1, lanes[over]] += 1
        if len(small := np.flatnonzero(size >> WORD == 0)):
            self.words[self.size[lanes[small]], lanes[small]] = low[small] >> WORD
            self.size[lanes[small]] += 1
            low[small] <<= WORD
            size[small] <<= WORD
        self.low[at], self.range[at] = low, size

    def finish(self) -> bytes:
        # the first word whose zeros lie in the range ends the code
        self.words[self.size, self.lanes] = (self.low >> WORD).astype(np.int64) + (self.low << WORD > 0)
        self.size += 1
        for k in range(int(self.size.max()) - 1, 0, -1):  # carries run towards the first word
            self.words[k - 1] += self.words[k] >> 32
        held = np.arange(len(self.words)) < self.size[:, None]
        return self.size.astype("<u2").tobytes() + self.words.T[held].astype("<u4").tobytes()


class _Decoder:
    """Reads the symbols that ``_Encoder`` wrote."""

    def __init__(self, lanes: int, code: bytes) -> None:
        sizes = np.frombuffer(code[: 2 * lanes], "<u2").astype(np.int64)
        if len(sizes) != lanes or len(code) != 2 * lanes + 4 * sizes.sum():
            raise ValueError("a block of token ids is not complete")
        self.words = np.zeros((lanes, int(sizes.max()) + 2), np.uint64)
        self.words[np.arange(self.words.shape[1]) < sizes[:, None]] = np.frombuffer(code[2 * lanes :], "<u4")
        self.words = self.words.T.copy()
        self.value = self.words[0] << WORD | self.words[1]
        self.range = np.full(lanes, (1 << 64) - 1, np.uint64)
        self.size = np.full(lanes, 2)
        self.lanes = np.arange(lanes)

    def target(self, at: Places, total: np.ndarray | np.uint64) -> np.ndarray:
        """The summed frequency that the next symbol of each run covers."""
        self.part = self.range[at] // total
        return np.minimum(self.value[at] // self.part, total - np.uint64(1))

    def take(self, at: Places, below: np.ndarray, above: np.ndarray) -> None:
        """Move on behind the symbols that ``target`` found."""
        value, size = self.value[at] - below * self.part, (above - below) * self.part
        if len(small := np.flatnonzero(size >> WORD == 0)):
            lanes = self.lanes[at][small]
            value[small] = value[small] << WORD | self.words[np.minimum(self.size[lanes], len(self.words) - 1), lanes]
            size[small] <<= WORD
            self.size[lanes] += 1
        self.value[at], self.range[at] = value, size


class _Frequencies:
    """How often each id was coded so far (order 0), summed up from time to time."""

    def __init__(self) -> None:
        self.counts = np.ones(IDS, np.int64)
        self.new: list[np.ndarray] = []
        self.sum_up()

    def sum_up(self) -> None:
        if self.new:
            self.counts += STEP * np.bincount(np.concatenate(self.new), minlength=IDS)
            self.new.clear()
        self.sums = np.concatenate([[0], np.cumsum(self.counts)]).astype(np.uint64)
        self.total = self.sums[-1]


def _run(coder: _Encoder | _Decoder, count: int, lanes: int, ids: np.ndarray | None) -> np.ndarray:
    """Code ``count`` ids, laid out as steps x runs.  Without ``ids`` they are read."""
    steps, longer = -(-count // lanes), count % lanes or lanes
    out = np.zeros((steps, lanes), np.uint16)
    plain, kinds = _Frequencies(), np.ones((16, 3), np.int64)
    # what followed each context, times four, plus how far to trust it
    one, two = np.zeros(IDS, np.int64), np.zeros(CONTEXTS, np.int64)
    last, before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
    for t in range(steps):
        if t == steps - 1:
            last, before = last[:longer], before[:longer]
        if t & (t - 1) == 0 or t % SUMMED == 0:
            plain.sum_up()
            above = np.cumsum(kinds, axis=1)
            below, total, first = ((x.ravel().astype(np.uint64)) for x in (above - kinds, above[:, 2], above[:, :2].T))
            above = above.ravel().astype(np.uint64)
        at = slice(0, len(last))
        slot = (last * 0x9E3779B1 ^ before * 0x85EBCA6B) >> 8 & CONTEXTS - 1
        by_two, by_one = two.take(slot), one.take(last)
        guess_two, guess_one = by_two >> 2, by_one >> 2
        mixed = (by_two & 3) << 2 | by_one & 3
        if ids is None:
            target = coder.target(at, total.take(mixed))
            kind = (target >= first.take(mixed)).astype(np.int64) + (target >= first.take(mixed + 16))
            which = mixed * 3 + kind
            coder.take(at, below.take(which), above.take(which))
            found = np.where(kind == 0, guess_two, guess_one)
            two_right, new = kind == 0, np.flatnonzero(kind == 2)
        else:
            found = ids[t, at].astype(np.int64)
            two_right = found == guess_two
            kind = np.where(two_right, 0, 2 - (found == guess_one))
            which, new = mixed * 3 + kind, np.flatnonzero(kind == 2)
            coder.code(at, total.take(mixed), below.take(which), above.take(which))
        if len(new):
            if ids is None:
                ours = np.searchsorted(plain.sums, coder.target(new, plain.total), "right") - 1
                coder.take(new, plain.sums.take(ours), plain.sums.take(ours + 1))
                found[new] = ours
            else:
                ours = found.take(new)
                coder.code(new, plain.total, plain.sums.take(ours), plain.sums.take(ours + 1))
            plain.new.append(ours)
        kinds += np.bincount(which, minlength=48).reshape(16, 3)
        # a right guess gains trust, a wrong one loses it and is replaced when none is left
        for table, place, known, right in ((two, slot, by_two, two_right), (one, last, by_one, found == guess_one)):
            trust = known & 3
            table[place] = np.where(right, known + (trust < 3), np.where(trust > 0, known - 1, found << 2))
        out[t, at] = found
        last, before = found, last
    return out


def _lanes(count: int) -> int:
    return min(LANES, -(-count // LEAST))


def _encode(block: np.ndarray) -> bytes:
    if block.max() >= IDS:
        raise ValueError(f"ids from {IDS} on cannot be stored")
    count, lanes = len(block), _lanes(len(block))
    steps, longer = -(-count // lanes), count % lanes or lanes
    ids, cut = np.zeros((steps, lanes), np.uint16), longer * steps
    ids[:, :longer] = block[:cut].reshape(longer, steps).T
    ids[: steps - 1, longer:] = block[cut:].reshape(lanes - longer, steps - 1).T
    coder = _Encoder(lanes, steps)
    _run(coder, count, lanes, ids)
    return HEADER.pack(MAGIC, count, zlib.crc32(block.astype("<u4").tobytes())) + coder.finish()


def _decode(stored: bytes) -> np.ndarray:
    magic, count, check = HEADER.unpack_from(stored)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    lanes = _lanes(count)
    steps, longer = -(-count // lanes), count % lanes or lanes
    ids = _run(_Decoder(lanes, stored[HEADER.size :]), count, lanes, None)
    found = np.concatenate([ids[:, :longer].T.ravel(), ids[: steps - 1, longer:].T.ravel()]).astype("<u4")
    if zlib.crc32(found.tobytes()) != check:
        raise ValueError("the checksum of a block of token ids does not match")
    return found


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Encode non-empty blocks of ids below 65,536."""
    return [_encode(np.asarray(block)) for block in blocks]


def decode_blocks(stored: list[bytes]) -> list[np.ndarray]:
    """The ids of each block; a damaged block raises an error."""
    return [_decode(x) for x in stored]
