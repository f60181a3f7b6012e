"""Words of many texts at once, as array operations on the Arrow buffer that holds them.

Tasks receive texts as Arrow columns. Splitting and hashing every word with Python strings costs
about a microsecond a word; here the same work is a few passes over the buffer. A run of bytes is
hashed from prefix sums of ``value(byte) * base**position`` modulo a prime: the difference of two
prefix sums, times the inverse power of the start, depends on the run's bytes alone. Two primes of 31
bits make one hash. (Powers of two as the modulus would let certain regular words collide for every base.)
The same identity over word hashes gives the hash of every window of words, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Two primes just below 2**31, each with what 2**31 leaves over it and with the base of its powers.
_FIELDS = ((2**31 - 1, 1, 0x5851F42D), (2**31 - 19, 19, 0x14057B7E))
_VALUES = np.random.default_rng(7).choice(2**31 - 20, 256, replace=False).astype(np.uint64) + np.uint64(1)
_powers: dict[tuple[int, int], np.ndarray] = {}
#: Powers kept for the next call; longer texts compute theirs anew.
_KEPT_POWERS = 1 << 21

#: The space and the five ASCII control blanks; no byte of a longer UTF-8 character equals one.
BLANKS = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
SPACE = np.arange(256) == 0x20


def _power(base: int, prime: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo ``prime``."""
    powers = _powers.get((base, prime), np.ones(1, np.uint64))
    while len(powers) < n:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), prime)) % np.uint64(prime)])
    if len(powers) <= _KEPT_POWERS:
        _powers[base, prime] = powers
    return powers[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads each input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:end]`` of 64-bit values."""
    small = not len(values) or values.max() < 2**31 - 19
    parts = []
    for prime, over, base in _FIELDS:
        terms = (values if small else values % np.uint64(prime)) * _power(base, prime, len(values))
        terms = (terms & np.uint64(2**31 - 1)) + (terms >> np.uint64(31)) * np.uint64(over)  # the same modulo the prime
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        inverse = _power(pow(base, -1, prime), prime, len(values) + 1)
        parts.append((sums[ends] - sums[starts]) % np.uint64(prime) * inverse[starts] % np.uint64(prime))
    return mixed(parts[0] << np.uint64(32) | parts[1])


@dataclass
class Words:
    """Words of consecutive texts: word ``i`` is ``data[start[i]:end[i]]``; text ``t`` has the words
    ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return run_hashes(_VALUES[self.data], self.start, self.end)

    def text(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offsets in them; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, blanks: np.ndarray = BLANKS) -> Words:
    """Maximal runs of bytes that are not ``blanks``, in order, never across two texts."""
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~blanks[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(data, start, end, np.searchsorted(start, at))


def slices(batch: pa.RecordBatch, column: str, size: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes of ``column`` (one row at least), which bounds the
    memory of array passes over it."""
    _, at = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last
