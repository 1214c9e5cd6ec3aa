import datetime as dt
import time
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fuelstar.functions.numbers import half_even_ratio, round_half_away
from fuelstar.functions.text import clean_line, split_lines
from fuelstar.operators.weighting import Weights, load_weights
from fuelstar.sources.reports import member_coverage, parse_reports
from tests import brute
from tests.conftest import data_dir

FF = "\u000c"
# A made-up report in the fixed-width layout: label in columns 1-18, week value in 19-23.
REPORT = [
    f"{FF} HEATING DEGREE DAY REPORT",
    "  LAST DATE OF DATA COLLECTION PERIOD IS JAN  6, 2024",
    " STATE             WEEK",
    " ALABAMA            120   -3    12",
    " DELAWARE           180   -3    12",
    f"{FF} DISTRCT COLUMBIA   170   -3    12",
    " NEW YORK           220   -3    12",
    " TEXAS              n/a   -3    12",
    " REGION",
    " NEW YORK           999   -3    12",
]
WEIGHTS = Weights((("E", "DELAWARE", 991890), ("E", "DISTRCT COLUMBIA", 670958), ("E", "NEW YORK", 20122262)))


def body(lines, sep="\n"):
    return sep.join(lines) + sep


def variant(name):
    lines = list(REPORT)
    if name == "only_new_york":
        lines = [x for x in lines if "DELAWARE" not in x and "DISTRCT" not in x]
    elif name == "delaware_twice":
        lines.insert(5, " DELAWARE           180   -3    12")
    elif name == "no_region":
        lines = [x for x in lines if x.strip() != "REGION"]
    elif name == "no_alabama":
        lines = [x for x in lines if "ALABAMA" not in x]
    elif name == "no_date":
        lines = [x for x in lines if "LAST DATE" not in x]
    elif name == "blank_delaware":
        lines = [x if "DELAWARE" not in x else " DELAWARE                -3    12" for x in lines]
    return body(lines)


# name -> (sum of value x weight / total weight, stored mean) from the fixture table.
EXPECTED = {
    "as_shown": ("216.64", 217),
    "only_new_york": ("220.00", 220),
    "delaware_twice": ("215.04", 215),
    "no_region": ("592.30", 592),
    "no_alabama": (None, None),
}


@pytest.fixture(scope="module")
def parsed(spark):
    names = [*EXPECTED, "no_date", "blank_delaware", "crlf"]
    rows = [
        (f"u/{n}", dt.datetime(2024, 1, 8), "heating", n, 200, variant(n) if n != "crlf" else body(REPORT, "\r\n"))
        for n in names
    ]
    df = spark.createDataFrame(rows, "url string, fetched_at timestamp, product string, name string, status int, body string")
    return {r.name: r for r in parse_reports(df, WEIGHTS).collect()}


@pytest.mark.parametrize("name", list(EXPECTED))
def test_weighted_means(parsed, name):
    row = parsed[name]
    mean = row.regions[0].mean
    expected, stored = EXPECTED[name]
    assert row.reason is None
    assert (None if mean is None else str(mean)) == expected
    assert row.week_end == dt.date(2024, 1, 5)
    if stored is not None:
        assert int(round(Decimal(expected), 0)) == stored


def test_crlf_equals_lf(parsed):
    assert parsed["crlf"].regions[0].mean == parsed["as_shown"].regions[0].mean
    assert parsed["crlf"].crlf and not parsed["as_shown"].crlf


def test_rejects(parsed):
    assert parsed["no_date"].reason == "no_date"
    assert parsed["blank_delaware"].reason == "bad_value"


def test_section_lines_keep_file_order(parsed):
    labels = [s.label for s in parsed["as_shown"].section]
    assert labels == ["ALABAMA", "DELAWARE", "DISTRCT COLUMBIA", "NEW YORK", "TEXAS"]
    assert parsed["as_shown"].section[0].line_no == 4


ROUNDING = [
    ("100.125", "100.12", 100),
    ("100.135", "100.14", 100),
    ("100.1250001", "100.13", 100),
    ("100.495", "100.50", 101),
    ("-100.5", "-100.50", -101),
]


@pytest.mark.parametrize("exact,two,stored", ROUNDING)
def test_rounding(spark, exact, two, stored):
    value = Fraction(exact)
    num, den = value.numerator, value.denominator
    row = spark.range(1).select(
        half_even_ratio(F.lit(num).cast("decimal(38,0)"), F.lit(den).cast("decimal(38,0)"), 2, "decimal(38,2)").alias("m")
    ).select("m", round_half_away(F.col("m")).cast("int").alias("i")).first()
    assert str(row.m) == two and row.i == stored


def _weights_dict(spark, folder):
    w = load_weights(spark.read.parquet(f"{folder}/area_weights.parquet"))
    out = {}
    for region, member, weight in w.rows:
        out.setdefault(region, {})[member] = weight
    return w, out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_plain_python(spark, scale):
    folder = data_dir(scale)
    weights, per_region = _weights_dict(spark, folder)
    files = spark.read.parquet(f"{folder}/report_files.parquet").where("status = 200")
    got = {(r.url, r.fetched_at): r for r in parse_reports(files, weights).collect()}
    for r in files.collect():
        reason, week_end, regions, sec = brute.judge_report(r.body, per_region)
        row = got[(r.url, r.fetched_at)]
        assert row.reason == reason, r.url
        if reason is None:
            assert row.week_end == week_end
            means = {g.region_code: (g.mean, g.members) for g in row.regions}
            for region, (mean, n) in regions.items():
                m, k = means[region]
                assert k == n and (m is None) == (mean is None), (r.url, region)
                if mean is not None:
                    assert Fraction(str(m)) == mean, (r.url, region)
        if r.body is not None:
            assert [(s.line_no, s.label, s.value_text) for s in row.section] == sec


def test_member_coverage(spark):
    weights = Weights((("E", "DELAWARE", 1), ("E", "NEW YORK", 1), ("E", "MAINE", 1), ("C", "TEXAS", 1)))
    report = body([
        "  LAST DATE OF DATA COLLECTION PERIOD IS JAN  6, 2024",
        " ALABAMA            120",
        " DELAWARE           180",
        " DELAWARE           181",
        " New York           220",
        " REGION",
    ])
    df = spark.createDataFrame([("u", dt.datetime(2024, 1, 8), "heating", "n", 200, report)],
                               "url string, fetched_at timestamp, product string, name string, status int, body string")
    cov = {r.region_code: r for r in member_coverage(parse_reports(df, weights), weights).collect()}
    e = cov["E"]
    assert (e.expected, e.found, e.missing, e.repeated, e.case_only) == (3, 1, 2, 1, 1)
    c = cov["C"]
    assert (c.expected, c.found, c.missing, c.repeated, c.case_only) == (1, 0, 1, 0, 0)


def test_coverage_of_a_report_with_very_many_lines(spark):
    weights = Weights((("E", "DELAWARE", 1), ("E", "MAINE", 1), ("E", "TEXAS", 1)))
    lines = ["DELAWARE", "Texas", "DELAWARE", *(f"PLACE {i}" for i in range(20_000))]
    df = spark.createDataFrame([("u", dt.datetime(2024, 1, 8), lines)], "url string, fetched_at timestamp, labels array<string>")
    parsed = df.select("url", "fetched_at", F.transform("labels", lambda l: F.struct(l.alias("label"))).alias("section"))
    started = time.monotonic()
    row = member_coverage(parsed, weights).first()
    assert (row.expected, row.found, row.missing, row.repeated, row.case_only) == (3, 1, 2, 1, 1)
    assert time.monotonic() - started < 10  # comparing every line with every other takes far longer


def test_lines_are_cut_without_searching_for_patterns(spark):
    df = spark.createDataFrame([("a\r\n\fb \t\rc\r\f\n\n",), ("x\n\f",), ("\r\r\n",), ("",)], "body string")
    lines = df.select(F.transform(split_lines(F.col("body")), clean_line).alias("lines"))
    assert [row.lines for row in lines.collect()] == [["a", "b", "c", "", ""], ["x", ""], ["", ""], [""]]
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan.lower() and "rlike" not in plan.lower()
