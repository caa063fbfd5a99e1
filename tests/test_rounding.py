"""Exact ratio rounding against Python's rational arithmetic, ties and signs included."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sellerpulse.functions import rounding


def _half_up(q: Fraction) -> int:
    mag = abs(q)
    r = int(mag) + (1 if mag - int(mag) >= Fraction(1, 2) else 0)
    return r if q >= 0 else -r


def _half_even(q: Fraction) -> int:
    mag = abs(q)
    base = int(mag)
    frac = mag - base
    r = base + (1 if frac > Fraction(1, 2) or (frac == Fraction(1, 2) and base % 2 == 1) else 0)
    return r if q >= 0 else -r


pairs = st.lists(
    st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)) | st.sampled_from([(93, 400), (-93, 400), (5, 2), (7, 2), (1, 8)]),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(pairs, st.integers(0, 3), st.sampled_from([1, 100]))
def test_ratio_rounding_is_exact(spark, rows, places, scale):
    df = spark.createDataFrame(rows, "n long, d long")
    out = df.select(
        "n",
        "d",
        rounding.ratio_half_up(F.col("n"), F.col("d"), places, scale).alias("up"),
        rounding.ratio_half_even(F.col("n"), F.col("d"), places, scale).alias("even"),
    ).collect()
    for r in out:
        q = Fraction(r.n * scale * 10**places, r.d)
        assert r.up == _half_up(q) / 10**places
        assert r.even == _half_even(q) / 10**places
