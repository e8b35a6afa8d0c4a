"""Upper-tail probabilities of the chi-squared and F distributions, down to 1e-300."""

from __future__ import annotations

import math

SMALLEST = 1e-300
_STEPS = 100_000


def _continued(terms, least: float = 1e-300) -> float:
    """1 / (b0 + a1 / (b1 + a2 / (b2 + ...))) from b0 and pairs (a, b), by Lentz's method."""
    b0 = next(terms)
    c, d = 1 / least, 1 / (b0 or least)
    value = d
    for a, b in terms:
        d = 1 / ((b + a * d) or least)
        c = (b + a / c) or least
        value *= c * d
        if abs(c * d - 1) < 1e-15:
            break
    return value


def chi_squared_tail(x: float, df: float) -> float:
    """P(X >= x) for X chi-squared with `df` degrees of freedom."""
    a, x = df / 2, x / 2
    if x <= 0:
        return 1.0
    scale = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = total = 1 / a
        n = a
        while term > total * 1e-17:
            n += 1
            term *= x / n
            total += term
        return max(0.0, 1 - total * math.exp(scale))

    def terms():
        yield x + 1 - a
        for i in range(1, _STEPS):
            yield -i * (i - a), x + 2 * i + 1 - a
    return _exp(scale + math.log(_continued(terms())))


def _exp(log_p: float) -> float:
    return 0.0 if log_p < math.log(SMALLEST) else min(1.0, math.exp(log_p))


def f_tail(x: float, df1: float, df2: float) -> float:
    """P(X >= x) for X F-distributed with `df1` and `df2` degrees of freedom."""
    if x <= 0:
        return 1.0
    a, b = df2 / 2, df1 / 2
    below, above = df2 / (df2 + df1 * x), df1 * x / (df2 + df1 * x)
    # log1p keeps the digits of a part close to 1
    log_below = math.log1p(-above) if above < 0.5 else math.log(below)
    log_above = math.log1p(-below) if below < 0.5 else math.log(above)
    scale = a * log_below + b * log_above + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)

    def part(a, b, x):
        """The incomplete beta integral over its front factor."""
        def terms():
            yield 1.0
            for m in range(_STEPS):
                yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
                yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0
        return _continued(terms()) / a
    if below < (a + 1) / (a + b + 2):
        return _exp(scale + math.log(part(a, b, below)))
    return min(1.0, max(0.0, 1 - math.exp(scale) * part(b, a, above)))
