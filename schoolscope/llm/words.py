"""Words of many texts at once, as numbers instead of strings."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: One random number for each byte value, and an odd base for places within a word.
_BYTES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_MASK = 2**64 - 1
#: ASCII white space, which separates words.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Words(NamedTuple):
    """The words of a batch: byte places in ``data``, a 64-bit hash each, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that sums and low bits of them are as good as random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a batch in one array, and where each text begins in it; NULL counts as empty."""
    texts = pc.fill_null(texts, "")
    large = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int64 if large else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[places[0]:places[-1]], (places - places[0]).astype(np.int64)


def runs_of(inside: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches where ``inside`` holds, cut at text borders."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = borders[borders < len(inside)]
    begins[borders] = inside[borders]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def find_words(texts: pa.Array, lower: bool) -> Words:
    """Words are the longest runs of characters other than ASCII white space.

    Equal words have equal hashes; different ones differ but for a chance of
    about 2**-64.  ``lower`` first turns A to Z into lower case.
    """
    data, places = text_bytes(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends = runs_of(~SPACES[data], places)
    size = 1 << max(22, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(size, _BASE)[:len(data)], out=sums[1:])
    back = _powers(size, pow(_BASE, -1, 2**64) & _MASK)
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, places))
