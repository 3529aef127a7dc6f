"""Statistical helpers as native Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms of the series and of the continued fraction; both are exact to 1e-12 on their side of SPLIT.
TERMS = 50
SPLIT = 2.0


def erfc(z: Column) -> Column:
    """Complementary error function.

    Near zero, one less the series erf(z) = 2 z exp(-z^2) / sqrt(pi) * (1 + 2z^2/3 (1 + 2z^2/5 (1 + ...))).
    Further out, Laplace's continued fraction exp(-z^2) / sqrt(pi) / (z + 1/2 / (z + 2/2 / (z + ...))).
    """
    a = F.abs(z)
    series, fraction = F.lit(1.0), a
    for i in range(TERMS, 0, -1):
        series = 1.0 + series * (a * a * (2.0 / (2 * i + 1)))
        fraction = a + (i / 2.0) / fraction
    scale = F.exp(-a * a) / math.sqrt(math.pi)
    upper = F.when(a < SPLIT, 1.0 - 2.0 * a * scale * series).otherwise(scale / fraction)
    return F.when(z >= 0, upper).otherwise(2.0 - upper)


def normal_upper_tail(z: Column) -> Column:
    """``1 - Phi(z)`` for the standard normal distribution."""
    return 0.5 * erfc(z / math.sqrt(2.0))
