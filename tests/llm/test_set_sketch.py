"""Estimates from SetSketch registers against sets of known similarity."""

import numpy as np
import pytest

from lakeshelf.llm import set_sketch


@pytest.mark.parametrize("size, other, shared", [(1000, 1000, 900), (1000, 1000, 500), (2000, 1500, 1400), (3000, 300, 300), (500, 500, 0)])
def test_similarity_is_estimated_from_all_registers_and_both_sizes(size, other, shared):
    rng = np.random.default_rng(size + shared)
    found = []
    for _ in range(60):
        hashes = rng.integers(0, 1 << 63, size + other - shared, dtype=np.uint64) * np.uint64(2)
        a, b = (set_sketch.registers(np.sort(part)) for part in (hashes[:size], hashes[size - shared:]))
        found.append(((a > b).sum(), (a == b).sum(), (a < b).sum()))
    larger, equal, smaller = np.array(found).T
    sizes = np.full(60, size), np.full(60, other)
    estimates = set_sketch.similarity(larger, equal, smaller, *sizes)
    true = shared / (size + other - shared)
    # A single estimate from 128 registers is off by 0.045 at most on average, the mean of 60 by far less.
    assert abs(estimates.mean() - true) < 0.02 and np.abs(estimates - true).max() < 0.2
    # It varies less than the share of equal registers, which ignores the sizes and the order.
    assert estimates.std() <= (equal / set_sketch.REGISTERS).std() + 1e-3
    assert (set_sketch.reaches(0.3, larger, equal, smaller, *sizes) == (estimates >= 0.3))[np.abs(estimates - 0.3) > 1e-3].all()
