"""Tail probabilities against closed forms and numeric integration."""

import math

import numpy as np
import pytest

from traitcast.functions.tails import chi_squared_tail, f_tail


@pytest.mark.parametrize("x", [0.1, 1, 5, 40, 600, 1300])
def test_chi_squared_with_even_degrees_of_freedom(x):
    for df in (2, 4, 10, 60):
        want = sum(math.exp(-x / 2 + k * math.log(x / 2) - math.lgamma(k + 1)) for k in range(df // 2))
        assert chi_squared_tail(x, df) == pytest.approx(want, rel=1e-9)
    assert chi_squared_tail(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-9)


@pytest.mark.parametrize("x", [0.01, 0.5, 1, 4, 90, 5000])
def test_f_tail(x):
    for n in (1, 7, 300, 100_000):
        # two degrees of freedom have a closed form
        assert f_tail(x, 2, n) == pytest.approx(max(math.exp(-n / 2 * math.log1p(2 * x / n)), 0), rel=1e-8, abs=1e-300)
    a, b = 1.5, 4.0  # half of 3 and 8 degrees of freedom
    t = np.linspace(0, 8 / (8 + 3 * x), 400_001)
    area = np.trapezoid(t ** (b - 1) * (1 - t) ** (a - 1), t)
    assert f_tail(x, 3, 8) == pytest.approx(area * math.gamma(a + b) / math.gamma(a) / math.gamma(b), rel=1e-5)


def test_limits():
    assert chi_squared_tail(0, 3) == f_tail(0, 2, 9) == 1 and chi_squared_tail(5000, 2) == 0
    assert f_tail(1e5, 2, 1_000_000) == 0
