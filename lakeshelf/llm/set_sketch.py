"""Word-shingle sets of texts and their SetSketch registers.

A register keeps the smallest hash of a set under one of many hash functions,
truncated to exponentially spaced steps.  Registers of a union are the maxima of
the registers, and two sets agree in a register about as often as their
similarity (Jaccard), so both banding and estimation work on them.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Words per shingle.
SHINGLE = 5
REGISTERS = 128
#: Registers that must agree in a band for two sets to become candidates.
BAND = 4
#: Ratio of neighbouring register steps: small, so different minima rarely share a step.
BASE = 1.02

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
#: Hashes that are worked on at a time, to stay in the processor's cache.
_PART = 512


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Words are separated by ASCII white space, with A-Z in lower case.  A text of
    fewer words than a shingle has is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    if not size:
        return hashes
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = _mix(total + hashes[k:len(words) - size + 1 + k])
    return np.unique(total)


def registers(hashes: np.ndarray) -> np.ndarray:
    """Registers of a set of 64-bit hashes."""
    low = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), _PART):
        np.minimum(low, (short[start:start + _PART, None] * _FACTORS + _OFFSETS).min(axis=0), out=low)
    return np.floor(1 - np.log((low + 1.0) / 2.0 ** 32) / np.log(BASE)).astype(np.uint16)


def bands(rows: np.ndarray) -> np.ndarray:
    """Band keys of register rows: one column per band, different bands never share a key by design."""
    grouped = rows.reshape(len(rows), -1, BAND).astype(np.uint64)
    keys = np.arange(grouped.shape[1], dtype=np.uint64)[None, :] + np.zeros((len(rows), 1), np.uint64)
    for k in range(BAND):
        keys = _mix(keys * np.uint64(65536) + grouped[:, :, k])
    return keys.view(np.int64)


def _step_chance(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that one set's register is larger, by the share of the union that can cause it, and its slope."""
    part = (BASE - 1) / BASE
    return -np.log1p(-share * part) / np.log(BASE), part / (1 - share * part) / np.log(BASE)


def reaches(level: float | np.ndarray, larger: np.ndarray, equal: np.ndarray, smaller: np.ndarray,
            size: np.ndarray | int, other_size: np.ndarray | int) -> np.ndarray:
    """Whether the likeliest similarity of two sets is ``level`` or more.

    ``larger``, ``equal`` and ``smaller`` count the registers by how those of the
    first set compare with the second's; both set sizes are known.  The logarithm of
    their joint likelihood is concave in the similarity (O. Ertl, SetSketch, 2021),
    so its slope at ``level`` tells on which side the peak lies.
    """
    u, v = size / (size + other_size), other_size / (size + other_size)
    up, up_slope = _step_chance(np.maximum(u - v * level, 1e-9))
    down, down_slope = _step_chance(np.maximum(v - u * level, 1e-9))
    up_slope, down_slope = v * up_slope, u * down_slope
    rises = equal * (up_slope + down_slope) / np.maximum(1 - up - down, 1e-9) >= larger * up_slope / up + smaller * down_slope / down
    return rises & (level <= np.minimum(u, v) / np.maximum(u, v))


def similarity(larger: np.ndarray, equal: np.ndarray, smaller: np.ndarray, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
    """Likeliest similarity of two sets, see :func:`reaches`; it is at most the ratio of their sizes."""
    low, high = np.zeros(len(equal)), np.minimum(size, other_size) / np.maximum(size, other_size)
    for _ in range(20):
        middle = (low + high) / 2
        above = reaches(middle, larger, equal, smaller, size, other_size)
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2
