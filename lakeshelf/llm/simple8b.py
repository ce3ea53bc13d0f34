"""Simple-8b: whole numbers packed into 64-bit words, coded and decoded with numpy.

The top four bits of a word select a layout: how many numbers share the other
60 bits, and how wide each is.  Numbers of more than 60 bits are escaped: they
go to a list beside the words, and a word with selector 15 holds their place in
it.  Every ``BLOCK`` numbers start a new word whose place is noted, so all
blocks are coded and decoded side by side and a reader can start at any block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bits per number, by selector; 60 // bits numbers share a word.
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = 60 // BITS
ESCAPE = 15
#: Numbers per block.
BLOCK = 1024

_LIMITS = np.uint64(1) << BITS.astype(np.uint64)
_STEPS = np.append(COUNTS, 1)
#: A block and room for a last word that reaches beyond it.
_ROW = BLOCK + 60


@dataclass
class Packed:
    """``size`` numbers in ``words``; block k starts at word ``starts[k]``."""

    size: int
    words: np.ndarray
    starts: np.ndarray
    escapes: np.ndarray


def _window_max(values: np.ndarray, width: int) -> np.ndarray:
    """Maximum over ``values[i : i + width]`` for each i that has so many."""
    span, best = 1, values
    while span * 2 <= width:
        best = np.maximum(best[:-span], best[span:])
        span *= 2
    rest = width - span
    return np.maximum(best[:len(best) - rest], best[rest:]) if rest else best


def pack(numbers: np.ndarray) -> Packed:
    """Pack unsigned numbers greedily: each word takes the most that fit."""
    size = len(numbers)
    blocks = -(-size // BLOCK)
    rows = np.zeros((blocks, _ROW), np.uint64)
    whole = np.zeros(blocks * BLOCK, np.uint64)
    whole[:size] = numbers
    rows[:, :BLOCK] = whole.reshape(blocks, BLOCK)
    flat = rows.reshape(-1)

    need = np.zeros(len(flat), np.uint8)
    for limit in _LIMITS:
        need += flat >= limit
    choice = np.full(len(flat), len(BITS), np.uint8)
    for selector in range(len(BITS) - 1, -1, -1):
        misfits = _window_max(need, int(COUNTS[selector])) > selector
        # 255, which leaves the choice as it was, where the next numbers do not fit
        part = choice[:len(misfits)]
        np.minimum(part, misfits.view(np.uint8) * np.uint8(255) | np.uint8(selector), out=part)

    # All blocks advance together, a word at a time.
    block = np.arange(blocks)
    at, end = block * _ROW, block * _ROW + np.minimum(BLOCK, size - block * BLOCK)
    firsts, owners = [], []
    while len(at):
        firsts.append(at)
        owners.append(block)
        at = at + _STEPS[choice[at]]
        going = at < end
        at, end, block = at[going], end[going], block[going]
    first = np.sort(np.concatenate(firsts)) if firsts else np.zeros(0, np.int64)
    words_in = np.bincount(np.concatenate(owners), minlength=blocks) if owners else np.zeros(0, np.int64)

    chosen = choice[first]
    words = np.zeros(len(first), np.uint64)
    for selector in np.unique(chosen):
        here = chosen == selector
        start = first[here]
        if selector == len(BITS):
            words[here] = (np.uint64(ESCAPE) << np.uint64(60)) | np.arange(len(start), dtype=np.uint64)
            continue
        word = np.full(len(start), int(selector) << 60, np.uint64)
        for k in range(COUNTS[selector]):
            word |= flat[start + k] << np.uint64(k * BITS[selector])
        words[here] = word
    return Packed(size, words, np.cumsum(words_in) - words_in, flat[first[chosen == len(BITS)]])


def unpack(packed: Packed, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Numbers ``start`` to ``stop`` of what was packed, decoding only the blocks that hold them."""
    stop = packed.size if stop is None else min(stop, packed.size)
    if start >= stop:
        return np.zeros(0, np.uint64)
    low, high = start // BLOCK, -(-stop // BLOCK)
    starts = np.append(packed.starts, len(packed.words))[low:high + 1]
    words = packed.words[starts[0]:starts[-1]]
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, [0, 1])[selectors]
    before = np.cumsum(counts) - counts
    first, length = starts[:-1] - starts[0], np.diff(starts)
    offsets = before + np.repeat(np.arange(high - low) * _ROW - before[first], length)
    out = np.zeros((high - low) * _ROW, np.uint64)
    for selector in np.unique(selectors):
        here = selectors == selector
        word, offset = words[here], offsets[here]
        if selector == ESCAPE:
            out[offset] = packed.escapes[(word & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for k in range(COUNTS[selector]):
            out[offset + k] = (word >> np.uint64(k * BITS[selector])) & mask
    kept = out.reshape(-1, _ROW)[:, :BLOCK].reshape(-1)
    return kept[start - low * BLOCK:stop - low * BLOCK]
