"""Tail probabilities for the hypothesis tests.

Spark reduces the data to a few sufficient statistics per feature; these functions
turn them into p-values. They are plain ``math`` / NumPy code, applied through
Arrow-batched pandas UDFs on the small result rows (see ``pvalue_udfs``).
"""

from __future__ import annotations

import math

import numpy as np

_EPS = 1e-15
_TINY = 1e-300


def normal_two_sided(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided(t: float, df: float) -> float:
    """Two-sided tail of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        ap, total, delta = a, 1.0 / a, 1.0 / a
        for _ in range(100000):
            ap += 1.0
            delta *= x / ap
            total += delta
            if abs(delta) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = d if abs(d) > _TINY else _TINY
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi2_sf(x: float, dof: float) -> float:
    """Upper tail of the chi-square distribution."""
    if x is None or math.isnan(x):
        return float("nan")
    return gammaincc(dof / 2.0, x / 2.0)


def kolmogorov_sf(lam: float) -> float:
    """Limiting Kolmogorov distribution: P(sqrt(n) D > lam)."""
    if lam <= 0:
        return 1.0
    if lam < 0.2:
        return 1.0
    total = 0.0
    for k in range(1, 200):
        term = math.exp(-2.0 * k * k * lam * lam)
        total += term if k % 2 else -term
        if term < 1e-18:
            break
    return min(1.0, max(0.0, 2.0 * total))


def ks_exact_two_sided(n1: int, n2: int, d: float) -> float:
    """Exact P(D >= d) for the two-sample KS statistic under the null hypothesis.

    Counts monotone lattice paths from (0, 0) to (n1, n2) that leave the band
    |i/n1 - j/n2| < d (Hodges 1958), walking the anti-diagonals with path
    probabilities so nothing overflows, and adding up those of the paths that leave it, so
    that small results are exact too. O((n1 + n2) * min(n1, n2)) NumPy work.
    """
    if n1 > n2:
        n1, n2 = n2, n1
    g = math.gcd(n1, n2)
    lcm = (n1 // g) * n2
    h = int(round(d * lcm))
    if h == 0:
        return 1.0
    limit = h * g  # inside the band when |i*n2 - j*n1| < h*g
    total = n1 + n2
    i = np.arange(n1 + 1, dtype=np.int64)
    prob = np.zeros(n1 + 1)
    prob[0] = 1.0
    left = 0.0
    for k in range(1, total + 1):
        remaining = float(total - k + 1)
        new = np.zeros(n1 + 1)
        # Step in sample 1: from (i-1, k-i) to (i, k-i).
        new[1:] += prob[:-1] * (n1 - i[:-1]) / remaining
        # Step in sample 2: from (i, k-1-i) to (i, k-i).
        j_prev = k - 1 - i
        ok = (j_prev >= 0) & (j_prev < n2)
        new += np.where(ok, prob * (n2 - j_prev) / remaining, 0.0)
        j = k - i
        inside = (j >= 0) & (j <= n2) & (np.abs(i * n2 - j * n1) < limit)
        prob = np.where(inside, new, 0.0)
        left += float(new[~inside].sum())
    return min(1.0, left)


def ks_two_sided(d: float, n1: int, n2: int, exact_limit: int = 10000) -> tuple[float, str]:
    """Two-sided two-sample KS p-value and the method used ('exact' or 'asymptotic')."""
    if n1 <= 0 or n2 <= 0 or d is None:
        return float("nan"), "none"
    if max(n1, n2) <= exact_limit:
        return ks_exact_two_sided(int(n1), int(n2), float(d)), "exact"
    en = n1 * n2 / (n1 + n2)
    return kolmogorov_sf(math.sqrt(en) * d), "asymptotic"
