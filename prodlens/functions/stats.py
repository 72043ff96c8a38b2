"""Normal-distribution helpers for the experiment statistics.

Spark SQL has no ``erfc``; the complementary error function of Commons Math, which ships with
Spark, is called through ``reflect`` so p-values stay accurate far into the tail (down to about
1e-300) and the work stays on the executors.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_SQRT2 = 2.0 ** 0.5


def erfc(x: Column) -> Column:
    """Complementary error function of a double column; NULL stays NULL."""
    # reflect cannot take NULL, so only non-null arguments reach it.
    return F.when(x.isNotNull(), _reflect_erfc(x).cast("double"))


def _reflect_erfc(x: Column) -> Column:
    return F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), x.cast("double"))


def two_sided_p_value(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z: erfc(|z| / sqrt 2)."""
    return erfc(F.abs(z) / F.lit(_SQRT2))


def normal_quantile(p: float) -> float:
    """Standard normal quantile of a literal probability (alpha, power)."""
    return NormalDist().inv_cdf(p)
