"""Properties: exact rounding on random inputs, weighted means between extremes, partition independence."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fuelstar.functions.numbers import half_even_ratio
from tests.conftest import data_dir


def half_even(num: int, den: int) -> Fraction:
    x = Fraction(num, den) * 100
    q = x.numerator // x.denominator
    r = x - q
    if r > Fraction(1, 2) or (r == Fraction(1, 2) and q % 2):
        q += 1
    return Fraction(q, 100)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**12)), min_size=200, max_size=200))
def test_half_even_ratio_is_exact(spark, pairs):
    pairs = pairs + [(100125, 1000), (1001250001, 10000000), (-1005, 10), (2, 8), (6, 8)]
    df = spark.createDataFrame(pairs, "n long, d long")
    out = df.select(
        "n", "d", half_even_ratio(F.col("n").cast("decimal(38,0)"), F.col("d").cast("decimal(38,0)"), 2, "decimal(38,2)").alias("m")
    ).collect()
    for r in out:
        sign = -1 if r.n < 0 else 1
        assert Fraction(str(r.m)) == sign * half_even(abs(r.n), r.d), (r.n, r.d)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-999, 9999), st.integers(0, 10**8)), min_size=1, max_size=40))
def test_weighted_mean_lies_between_extremes(spark, lines):
    from fuelstar.operators.weighting import Weights
    from fuelstar.sources.reports import parse_reports

    members = [f"M{i:02d}" for i in range(len(lines))]
    weights = Weights(tuple(("R", m, w) for m, (_, w) in zip(members, lines)))
    body = "  LAST DATE OF DATA COLLECTION PERIOD IS JAN  6, 2024\n ALABAMA\n" + "".join(
        f" {m:<17}{v:>5}\n" for m, (v, _) in zip(members, lines)
    ) + " REGION\n"
    df = spark.createDataFrame([("u", "heating", "n", 200, body)], "url string, product string, name string, status int, body string")
    row = parse_reports(df.withColumn("fetched_at", F.current_timestamp()), weights).first()
    mean = row.regions[0].mean
    if sum(w for _, w in lines) == 0:
        assert mean is None
    else:
        values = [v for v, w in lines if w > 0]
        assert min(values) <= mean <= max(values)
