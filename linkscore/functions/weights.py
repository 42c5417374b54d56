"""Transition weights.

Ranks use the weight ``w(u) = 1 / out_degree(u)`` in one of two precisions:

* ``"float32"``: the quotient rounded to the nearest single-precision float,
  written as the shortest decimal text that reads back to that float (the
  nearest such text, ties to an even last digit) and read back as a double.
  So ``1/3`` becomes ``0.33333334`` and ``1/2`` stays ``0.5``.  Ranks built
  on this weight match engines that pass float weights through text.
* ``"float64"``: the exact double ``1.0 / out_degree``.

Only the distinct out-degree values need a weight, and a graph with ``E``
edges has at most ``sqrt(2 E)`` of them (``1 + 2 + ... + k <= E``), so the
exact float32 rule runs as a small Arrow-batched function over that distinct
set and the result is joined back on the degree.
"""

from __future__ import annotations

import math
import sys
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRECISIONS = ("float32", "float64")


def _float32_bits(value: np.float32) -> int:
    return int(np.frombuffer(np.float32(value).tobytes(), dtype=np.uint32)[0])


def nearest_float32(x: Fraction) -> np.float32:
    """The single-precision float nearest to the positive rational ``x``,
    ties to an even significand."""
    guess = np.float32(float(x))
    candidates = [
        np.nextafter(guess, np.float32(0.0)),
        guess,
        np.nextafter(guess, np.float32(np.inf)),
    ]
    return min(
        candidates,
        key=lambda c: (abs(Fraction(float(c)) - x), _float32_bits(c) & 1),
    )


def _decimal_exponent(x: Fraction) -> int:
    """floor(log10(x)) for a positive rational, computed exactly."""
    e = math.floor(math.log10(x.numerator) - math.log10(x.denominator))
    while Fraction(10) ** e > x:
        e -= 1
    while Fraction(10) ** (e + 1) <= x:
        e += 1
    return e


def shortest_float32_decimal(f: np.float32) -> tuple[int, int]:
    """Shortest decimal that reads back to the positive float ``f``.

    Returns ``(digits, exponent)`` with value ``digits * 10**exponent``.  Among
    the shortest decimals the one nearest to ``f`` wins, ties to an even last
    digit.  Reading back rounds to nearest with ties to an even significand.
    """
    exact = Fraction(float(f))
    below = Fraction(float(np.nextafter(f, np.float32(0.0))))
    above = Fraction(float(np.nextafter(f, np.float32(np.inf))))
    low, high = (exact + below) / 2, (exact + above) / 2
    closed = (_float32_bits(f) & 1) == 0

    def reads_back(c: Fraction) -> bool:
        if closed:
            return low <= c <= high
        return low < c < high

    top = _decimal_exponent(exact)
    for digits in range(1, 18):
        exponent = top - digits + 1
        scale = Fraction(10) ** (-exponent)
        scaled = exact * scale
        floor_digits = scaled.numerator // scaled.denominator
        options = []
        for k in (floor_digits, floor_digits + 1):
            c = Fraction(k) / scale
            if k > 0 and reads_back(c):
                options.append((abs(c - exact), k % 2, k))
        if options:
            _, _, k = min(options)
            return k, exponent
    raise ValueError(f"no decimal reads back to {f!r}")


def float32_text_weight(degree: int) -> float:
    """Weight of an out-degree under the float32 text rule."""
    if degree <= 0:
        raise ValueError("out-degree must be positive")
    f = nearest_float32(Fraction(1, int(degree)))
    digits, exponent = shortest_float32_decimal(f)
    return float(f"{digits}e{exponent}")


def float32_text_weights(degrees: pd.Series) -> pd.Series:
    """Vectorised form over a batch of degrees, each distinct value once."""
    unique = pd.unique(degrees)
    table = {int(d): float32_text_weight(int(d)) for d in unique}
    return degrees.map(table).astype("float64")


# Ship this module's code with the function, so Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_float32_text_weight_udf = F.pandas_udf(float32_text_weights, T.DoubleType())


def weight_column(degree: Column | str, precision: str = "float32") -> Column:
    """Column expression for the weight of an out-degree column.

    Prefer :func:`degree_weights`, which evaluates the float32 rule once per
    distinct degree instead of once per row.
    """
    degree = F.col(degree) if isinstance(degree, str) else degree
    if precision == "float64":
        return F.lit(1.0) / degree.cast("double")
    if precision == "float32":
        return _float32_text_weight_udf(degree.cast("long"))
    raise ValueError(f"precision must be one of {PRECISIONS}, got {precision!r}")


def degree_weights(degrees: DataFrame, degree_col: str = "out_degree",
                   precision: str = "float32") -> DataFrame:
    """Map each distinct degree value of ``degrees`` to its weight.

    Returns ``(degree_col, weight)``, one row per distinct degree.  Its size
    is bounded by ``sqrt(2 * edges)``, so callers may broadcast it.
    """
    distinct = degrees.select(F.col(degree_col).cast("long").alias(degree_col)).distinct()
    return distinct.select(degree_col, weight_column(degree_col, precision).alias("weight"))


__all__ = [
    "PRECISIONS",
    "nearest_float32",
    "shortest_float32_decimal",
    "float32_text_weight",
    "float32_text_weights",
    "weight_column",
    "degree_weights",
]
