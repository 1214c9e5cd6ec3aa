"""Fixed-width weekly degree-day reports, one download per row.

A report body holds header lines, a ``LAST DATE OF DATA COLLECTION PERIOD IS
MMM d, yyyy`` line, then one line per member (label in characters 1-18, week
value in 19-23) from the first ``ALABAMA`` line up to a ``REGION`` line.

Everything about a report is computed on its own row with array functions:
the cleaned lines, the marker positions, the member section, the regional
weighted sums and the reject reason. Nothing shuffles until callers dedup or
aggregate the small per-report results. The member weights travel inside the
plan as a literal map, which is why their size is checked when they are loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelstar.functions import evaluate_once
from fuelstar.functions.dates import parse_report_date
from fuelstar.functions.numbers import half_even_ratio, is_decimal_text
from fuelstar.functions.text import clean_line, fixed_width, split_lines, strip_ws
from fuelstar.operators.weighting import Weights

DATE_MARKER = "LAST DATE"
START_MARKER = "ALABAMA"
END_MARKER = "REGION"
LABEL_COLUMNS = (1, 18)
VALUE_COLUMNS = (19, 5)
# Means at or above this magnitude do not fit the staging type decimal(6,2).
MEAN_LIMIT = 10000

_SECTION_TYPE = "array<struct<line_no:int,label:string,value_text:string>>"


def _weight_vectors(weights: Weights) -> Column:
    """member -> array<bigint> of its weight in each region (``weights.regions`` order; null where absent)."""
    regions = weights.regions
    by_member = weights.by_member()
    if not by_member:
        return F.expr("cast(map() as map<string,array<bigint>>)")
    pairs = []
    for member in sorted(by_member):
        per_region = dict(by_member[member])
        pairs.append(F.lit(member))
        pairs.append(F.array(*[F.lit(per_region.get(r)).cast("bigint") for r in regions]))
    return F.create_map(*pairs)


def _region_members(weights: Weights) -> Column:
    """array<struct<region_code, members array<string>>> as a literal."""
    return F.array(
        *[
            F.struct(F.lit(r).alias("region_code"), F.array(*[F.lit(m) for m in ms]).alias("members"))
            for r, ms in sorted(weights.by_region().items())
        ]
    )


def _marker_position(trimmed: Column, test) -> Column:
    """1-based position of the first trimmed line that passes ``test``; 0 when none does."""
    return F.array_position(F.transform(trimmed, test), True).cast("int")


def parse_reports(reports: DataFrame, weights: Weights) -> DataFrame:
    """Judge and measure every status-200 download: ``measure_reports(read_reports(reports), weights)``."""
    return measure_reports(read_reports(reports), weights)


def read_reports(reports: DataFrame) -> DataFrame:
    """Cut every status-200 download into its collection date, member section and format flags.

    Output columns: ``url, fetched_at, product, name, has_body, report_date,
    week_end, date_reason`` (``no_date`` / ``bad_date`` / null), ``section`` and
    the profile flags. No weights are needed, so jobs that only read dates or
    lines skip the regional arithmetic.
    """
    return _read(reports)


def _read(reports: DataFrame) -> DataFrame:
    """See ``read_reports``.

    Output columns: ``url, fetched_at, product, name, has_body`` and

    * ``report_date``, ``week_end``: the collection date and the Friday before it;
    * ``section``: member lines ``(line_no, label, value_text)`` in file order;
    * ``regions``: per region ``(region_code, mean decimal(38,2), members)``;
    * ``reason``: ``no_date``, ``bad_date``, ``bad_value`` or ``overflow``; null when the report is usable;
    * profile flags (``crlf``, ``cr_only``, ``form_feeds``, ``no_date_line``, ``no_start_marker``,
      ``no_end_marker``, ``mixed_case``).

    Exact repeated downloads give identical rows; callers dedup their own outputs.
    """
    keys = ["url", "fetched_at", "product", "name"]
    base = reports.where(F.col("status") == 200).select(
        *keys,
        F.col("body").isNotNull().alias("has_body"),
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
    )
    lined = base.select(
        *keys,
        "has_body",
        F.col("body").contains("\r\n").alias("crlf"),
        (F.col("body").contains("\r") & ~F.col("body").contains("\r\n")).alias("cr_only"),
        F.col("body").contains("\u000c").alias("form_feeds"),
        F.transform(split_lines(F.col("body")), clean_line).alias("lines"),
    )
    flags = ["crlf", "cr_only", "form_feeds"]
    trimmed = lined.select(*keys, "has_body", *flags, "lines", F.transform("lines", strip_ws).alias("trimmed"))
    marked = trimmed.select(
        *keys,
        "has_body",
        *flags,
        "lines",
        _marker_position(F.col("trimmed"), lambda t: t.startswith(DATE_MARKER)).alias("date_pos"),
        _marker_position(F.col("trimmed"), lambda t: t.startswith(START_MARKER)).alias("start_pos"),
        _marker_position(F.col("trimmed"), lambda t: t == END_MARKER).alias("end_pos"),
    )
    start, end, n = F.col("start_pos"), F.col("end_pos"), F.size("lines")
    length = (
        F.when(start == 0, 0).when(end == 0, n - start + 1).when(end < start, 0).otherwise(end - start)
    )
    # Lambdas below refer only to their own variables: Catalyst may inline a
    # computed column into a lambda, which would recompute it for every element.
    numbered = F.transform("lines", lambda line, i: F.struct((i + 1).cast("int").alias("line_no"), line.alias("text")))
    section_lines = F.when(length > 0, F.slice(numbered, F.greatest(start, F.lit(1)), length))
    label_from, label_len = LABEL_COLUMNS
    value_from, value_len = VALUE_COLUMNS
    section = F.coalesce(
        F.transform(
            section_lines,
            lambda x: F.struct(
                x["line_no"].alias("line_no"),
                fixed_width(x["text"], label_from, label_len).alias("label"),
                fixed_width(x["text"], value_from, value_len).alias("value_text"),
            ),
        ),
        F.expr(f"cast(array() as {_SECTION_TYPE})"),
    )
    date_line = F.when(F.col("date_pos") > 0, F.element_at("lines", F.greatest(F.col("date_pos"), F.lit(1))))
    dated = evaluate_once(marked).select(
        *keys,
        "has_body",
        *flags,
        (F.col("date_pos") == 0).alias("no_date_line"),
        (start == 0).alias("no_start_marker"),
        (end == 0).alias("no_end_marker"),
        parse_report_date(date_line).alias("report_date"),
        section.alias("section"),
    )
    return dated.select(
        *keys,
        "has_body",
        "report_date",
        F.date_sub("report_date", 1).alias("week_end"),
        F.when(F.col("no_date_line"), "no_date").when(F.col("report_date").isNull(), "bad_date").alias("date_reason"),
        "section",
        *flags,
        "no_date_line",
        "no_start_marker",
        "no_end_marker",
        F.exists("section", lambda s: s["label"] != F.upper(s["label"])).alias("mixed_case"),
    )


def measure_reports(read: DataFrame, weights: Weights) -> DataFrame:
    """Add per-region weighted means (``regions``) and the first reject ``reason`` to ``read_reports`` rows.

    Reasons, in order: ``no_date``, ``bad_date``, ``bad_value`` (a member line
    whose value is not decimal text), ``overflow`` (a region's mean reaches
    10000 in magnitude); null when the report is usable.
    """
    vectors = _weight_vectors(weights)
    looked_up = read.select(
        "*",
        F.transform(
            "section",
            lambda s: F.struct(
                F.try_element_at(vectors, s["label"]).alias("wv"),
                F.when(is_decimal_text(s["value_text"]), s["value_text"].try_cast("decimal(10,4)") * 10000)
                .cast("decimal(20,0)")
                .alias("v4"),
            ),
        ).alias("matched"),
    )

    # One pass over the lines carries a (sum of value x weight, sum of weights,
    # line count) accumulator per region.
    zero = F.struct(
        F.lit(0).cast("decimal(38,0)").alias("s"), F.lit(0).cast("decimal(38,0)").alias("w"), F.lit(0).alias("n")
    )
    start_acc = F.array(*[zero for _ in weights.regions]) if weights.regions else F.expr(
        "cast(array() as array<struct<s:decimal(38,0),w:decimal(38,0),n:int>>)"
    )

    def add(acc: Column, x: Column) -> Column:
        def bump(a: Column, wt: Column) -> Column:
            weight = wt.cast("decimal(20,0)")
            return F.when(wt.isNull(), a).otherwise(
                F.struct(
                    (a["s"] + x["v4"] * weight).cast("decimal(38,0)").alias("s"),
                    (a["w"] + weight).cast("decimal(38,0)").alias("w"),
                    (a["n"] + 1).alias("n"),
                )
            )

        return F.when(x["wv"].isNull(), acc).otherwise(F.zip_with(acc, x["wv"], bump))

    def region_mean(code: Column, t: Column) -> Column:
        return F.struct(
            code.alias("region_code"),
            half_even_ratio(t["s"], t["w"] * 10000, 2, "decimal(38,2)").alias("mean"),
            t["n"].cast("int").alias("members"),
        )

    regions = F.array(*[F.lit(r) for r in weights.regions]) if weights.regions else F.expr("cast(array() as array<string>)")
    summed = looked_up.select(
        "*",
        F.aggregate("matched", start_acc, add).alias("totals"),
        F.exists("matched", lambda x: x["wv"].isNotNull() & x["v4"].isNull()).alias("bad_value"),
    )
    measured = evaluate_once(summed).select("*", F.zip_with(regions, "totals", region_mean).alias("regions"))
    reason = (
        F.when(F.col("date_reason").isNotNull(), F.col("date_reason"))
        .when(F.col("bad_value"), "bad_value")
        .when(F.exists("regions", lambda r: F.abs(r["mean"]) >= MEAN_LIMIT), "overflow")
    )
    return measured.select(*read.columns, "regions", reason.alias("reason")).drop("date_reason")


def member_coverage(parsed: DataFrame, weights: Weights) -> DataFrame:
    """Per report and region: expected, found, missing, repeated and case-only members.

    The section labels are taken out once per report. Regions are compared with them
    as whole sets; only members whose labels may repeat or that are missing are
    looked at one by one, so the work grows with the number of lines, not its square.
    """
    labels = evaluate_once(parsed.select("url", "fetched_at", F.transform("section", lambda s: s["label"]).alias("labels")))
    distinct = F.array_distinct("labels")
    members = F.array(*[F.lit(m) for m in weights.members]).cast("array<string>")
    repeats = F.filter(F.array_intersect(members, distinct), lambda m: F.size(F.filter("labels", lambda x: x == m)) > 1)
    seen = evaluate_once(
        labels.select(
            "url",
            "fetched_at",
            "labels",
            F.transform("labels", lambda l: F.upper(l)).alias("upper_labels"),
            F.when(F.size(distinct) < F.size("labels"), repeats).otherwise(F.expr("cast(array() as array<string>)")).alias("repeats"),
        )
    )

    def coverage(rm: Column) -> Column:
        expected, missing = F.size(rm["members"]), F.array_except(rm["members"], F.col("labels"))
        return F.struct(
            rm["region_code"].alias("region_code"),
            expected.cast("int").alias("expected"),
            (expected - F.size(missing)).cast("int").alias("found"),
            F.size(missing).cast("int").alias("missing"),
            F.size(F.array_intersect(rm["members"], F.col("repeats"))).cast("int").alias("repeated"),
            F.size(F.filter(missing, lambda m: F.array_contains("upper_labels", F.upper(m)))).cast("int").alias("case_only"),
        )

    return seen.select(
        "url", "fetched_at", F.explode(F.transform(_region_members(weights), coverage)).alias("c")
    ).select("url", "fetched_at", "c.*")
