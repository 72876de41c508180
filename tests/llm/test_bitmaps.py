"""The bitmap bound of the similarity join never exceeds the true difference of two sets."""

import numpy as np

from valora.llm.jaccard import least_difference, parity_bits


def test_bits_bound_the_difference_of_sets():
    draw = np.random.default_rng(5)
    for size in (1, 2, 63, 64, 65, 700, 5000):
        for other in (1, 60, 900, 5000):
            x = draw.integers(0, 1 << 63, size, dtype=np.uint64)
            y = np.concatenate((x[:other * 9 // 10], draw.integers(0, 1 << 63, other // 10 + 1, dtype=np.uint64)))
            x, y = np.unique(x), np.unique(y)
            found = least_difference(parity_bits(x), parity_bits(y))
            assert found == least_difference(parity_bits(y), parity_bits(x)) <= len(np.setxor1d(x, y))
    assert least_difference(parity_bits(x), parity_bits(x)) == 0


def test_bits_tell_unrelated_sets_apart():
    draw = np.random.default_rng(6)
    x, y = (np.unique(draw.integers(0, 1 << 63, 1000, dtype=np.uint64)) for _ in range(2))
    assert least_difference(parity_bits(x), parity_bits(y)) > 2000 * 25 / 175
