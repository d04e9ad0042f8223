"""Tail probabilities for test statistics, as vectorised pandas UDFs.

They run on aggregated result rows only (one row per tested feature). Degrees of freedom are whole
numbers, so the chi-square tail is a finite sum; the beta integral is computed by quadrature.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(200)
#: Logarithm of the share of an integrand's peak below which it no longer counts.
_NEGLIGIBLE = -45.0


def gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) for whole and half numbers ``a``.

    Q(a + 1, x) = Q(a, x) + x^a e^-x / Gamma(a + 1), from Q(0, x) = 0 or Q(1/2, x) = erfc(sqrt x).
    """
    if x < 0 or a <= 0 or 2 * a != int(2 * a):
        return float("nan")
    if x == 0:
        return 1.0
    first = a % 1
    powers = first + np.arange(int(a))
    log_gamma = math.lgamma(first + 1) + np.r_[0.0, np.cumsum(np.log(powers[1:]))] if len(powers) else powers
    tail = math.erfc(math.sqrt(x)) if first else 0.0
    return min(1.0, tail + float(np.exp(powers * math.log(x) - x - log_gamma).sum()))


def beta_i(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) for a, b >= 1/2.

    With t = sin(u)^2 the integral is that of 2 sin(u)^(2a-1) cos(u)^(2b-1), which is smooth. Above the
    mean, the other tail is the smaller one: I_x(a, b) = 1 - I_(1-x)(b, a).
    """
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    if x > a / (a + b):
        return 1.0 - beta_i(b, a, 1.0 - x)
    top = math.asin(math.sqrt(x))

    def log_integrand(u):
        return (2 * a - 1) * np.log(np.sin(u)) + (2 * b - 1) * np.log(np.cos(u))

    peak = float(log_integrand(top))
    low = math.asin(min(1.0, math.exp((peak + _NEGLIGIBLE) / (2 * a - 1)))) if a > 0.5 else 0.0
    half = (top - low) / 2
    area = half * float(_WEIGHTS @ np.exp(log_integrand(low + half * (_NODES + 1)) - peak))
    return 2 * area * math.exp(peak + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b))


def chi2_sf(stat: float, dof: float) -> float:
    """Upper tail of the chi-square distribution; 1 for no degrees of freedom."""
    if stat is None or dof is None or math.isnan(stat):
        return float("nan")
    if dof <= 0:
        return 1.0
    return gamma_q(dof / 2.0, max(stat, 0.0) / 2.0)


def t_two_sided(t: float, dof: float) -> float:
    """Two-sided tail of Student's t."""
    if t is None or dof is None or math.isnan(t) or dof <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return beta_i(dof / 2.0, 0.5, dof / (dof + t * t))


def normal_upper_doubled(z: float) -> float:
    """Twice the upper tail of the standard normal at z (above 1 for negative z)."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(z / math.sqrt(2.0))


def _vectorise(fn, *series: pd.Series) -> pd.Series:
    out = [fn(*[None if pd.isna(v) else float(v) for v in vals]) for vals in zip(*series)]
    return pd.Series([None if (v is None or math.isnan(v)) else v for v in out], dtype="float64")


@F.pandas_udf(DoubleType())
def chi2_pvalue(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorise(lambda s, d: float("nan") if s is None or d is None else chi2_sf(s, d), stat, dof)


@F.pandas_udf(DoubleType())
def t_pvalue(t: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorise(lambda s, d: float("nan") if s is None or d is None else t_two_sided(s, d), t, dof)


@F.pandas_udf(DoubleType())
def normal_pvalue(z: pd.Series) -> pd.Series:
    return _vectorise(lambda s: float("nan") if s is None else normal_upper_doubled(s), z)
