"""The normal distribution as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the rational approximation 7.1.26 of the error function by Abramowitz and Stegun.
SCALE = 0.3275911
WEIGHTS = [0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429]


def two_sided_p_value(z: Column) -> Column:
    """Probability of a standard normal value at least as far from 0 as ``z``, within 2e-7."""
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = 1 / (1 + SCALE * x)
    series = F.lit(0.0)
    for weight in reversed(WEIGHTS):
        series = (series + weight) * t
    return series * F.exp(-x * x)
