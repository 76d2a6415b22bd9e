"""The 2x2 chi-square statistic and its exact ordering key.

For a term t and a category c, with N documents, n_c in c, n_t containing t
and n_tc in c containing t, the statistic of term presence against category
membership is

    chi2 = N (AD - BC)^2 / ((A+B)(C+D)(A+C)(B+D))
         = N (N n_tc - n_t n_c)^2 / (n_t (N - n_t) n_c (N - n_c))

Products of two counts pass 64 bits from about three billion documents, so they
are taken in DECIMAL(38, 0), which is exact for corpora of up to 10^18
documents; the rest of the score is double arithmetic.

Ranking must judge ties on exact values, and the double may differ in its last
bit between two pairs whose exact scores are equal. Within one category N and
n_c are fixed, so the order of scores is the order of the rational
(N n_tc - n_t n_c)^2 / (n_t (N - n_t)). ``rank_key`` gives that rational as its
integer part and 45 exact decimal digits of its fraction. Distinct values with
these denominators differ by more than 1e-45 for corpora of up to 150 billion
documents, so the key orders them exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DEC = "decimal(38,0)"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def product(a: Column, b: Column) -> Column:
    """Exact product of two counts."""
    return (a.cast("decimal(18,0)") * b.cast("decimal(18,0)")).cast(_DEC)


def chi_square_col(n_tc, n_t, n_c, n) -> Column:
    """Chi-square score (double) from the four document counts."""
    n_tc, n_t, n_c, n = map(_c, (n_tc, n_t, n_c, n))
    delta = (product(n, n_tc) - product(n_t, n_c)).cast("double")
    den_t = product(n_t, n - n_t).cast("double")
    den_c = product(n_c, n - n_c).cast("double")
    return n.cast("double") * (delta * delta) / (den_t * den_c)


def rank_key(n_tc, n_t, n_c, n) -> Column:
    """Exact ordering key of the score within one category (larger is better).

    A struct of the integer part of (N n_tc - n_t n_c)^2 / (n_t (N - n_t)) and
    the first 45 decimal digits of its fraction (15 and 30), all exact. With
    delta = q den + r, the square over den is (delta + r) q + r^2 / den, and
    r^2 is divided in two limbs of r, so no product passes 38 digits.
    """
    n_tc, n_t, n_c, n = map(_c, (n_tc, n_t, n_c, n))
    delta = F.abs(product(n, n_tc) - product(n_t, n_c))
    den = product(n_t, n - n_t)
    limb, block = F.lit(10**11).cast(_DEC), F.lit(10**15).cast(_DEC)

    def divide(x, by):
        # The remainder goes first, so that the DECIMAL division is exact.
        rest = x % by
        return ((x - rest) / by).cast(_DEC), rest

    times = lambda a, b: (a.cast("decimal(38,0)") * b.cast("decimal(38,0)")).cast(_DEC)
    q, r = divide(delta, den)
    high, low = divide(r, limb)
    q_high, r_high = divide(times(high, r), den)
    q_low, rest = divide((times(r_high, limb) + times(low, r)).cast(_DEC), den)
    whole = (times((delta + r).cast(_DEC), q) + times(q_high, limb) + q_low).cast(_DEC)
    first, rest = divide(times(rest, block), den)
    second, rest = divide(times(rest, block), den)
    third, _ = divide(times(rest, block), den)
    return F.struct(whole.alias("whole"), first.cast("long").alias("frac"), (times(second, block) + third).cast(_DEC).alias("frac2"))


@F.pandas_udf(T.DoubleType())
def _upper_tail_1df(chi2: pd.Series) -> pd.Series:
    x = chi2.to_numpy(dtype="float64", na_value=np.nan)
    out = np.array([math.erfc(math.sqrt(v / 2.0)) if v == v else np.nan for v in x])
    return pd.Series(out)


@F.pandas_udf(T.DoubleType())
def _exact_score(n_tc: pd.Series, n_t: pd.Series, n_c: pd.Series, n: pd.Series) -> pd.Series:
    out = []
    for tc, t, c, total in zip(n_tc.tolist(), n_t.tolist(), n_c.tolist(), n.tolist()):
        out.append(total * (total * tc - t * c) ** 2 / (t * (total - t) * c * (total - c)))
    return pd.Series(out, dtype="float64")


def exact_chi_square_col(n_tc, n_t, n_c, n) -> Column:
    """The chi-square score as the double nearest to its exact value, for counts of any size.

    ``chi_square_col`` rounds at every step and may miss the last bits. Here numerator
    and denominator are whole numbers without a limit, divided once. Meant for selected
    terms, not for every pair.
    """
    return _exact_score(*map(_c, (n_tc, n_t, n_c, n)))


def p_value_col(chi2) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom.

    P(X >= x) = erfc(sqrt(x / 2)). ``erfc`` is not a Spark built-in, so it runs
    as an Arrow-batched pandas UDF on the scored pairs only (one value per
    term and category, never per posting).
    """
    return _upper_tail_1df(_c(chi2))
