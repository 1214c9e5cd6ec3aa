"""Landed JSON series extracts: parse, judge and keep records, one file per row.

A landed file is a JSON array of records ``{"period", "value", ...}``. Every
file is judged on its own row with array functions, so validation never
shuffles: the body is parsed once into ``array<map<string, variant>>``, which
keeps both key presence (a missing ``value`` key differs from ``null``) and the
JSON type (the number ``0`` is blank, the string ``"0"`` is not).

Rules, in the order their reasons apply:

* ``invalid_json``: the body is not a JSON array of objects;
* ``missing_key``: an object has no ``period``, or an object that is kept has no ``value``;
* records with a null or empty period, or a null, empty or numeric-zero value, are skipped;
* ``bad_date``: a kept period is not a real ``yyyy-M-d`` date;
* ``bad_value``: a kept value is neither a JSON number nor decimal text, or is 10^12 or more in magnitude;
* ``duplicate_period``: two kept records share a date.

Kept values are rounded half up to six places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstar.functions import evaluate_once
from fuelstar.functions.dates import ISO_DATE_TEXT
from fuelstar.functions.numbers import DECIMAL_TEXT

RECORDS_TYPE = "map<string,array<map<string,variant>>>"
VALUE_TYPE = "decimal(18,6)"
MAX_MAGNITUDE = "1000000000000"

# One struct per JSON object, with everything later rules need. Written as SQL so
# the higher-order functions read naturally.
_OBJECTS = f"""
transform(objs, m -> named_struct(
    'has_period', map_contains_key(m, 'period'),
    'period_text', cast(m['period'] as string),
    'has_value', map_contains_key(m, 'value'),
    'value_type', schema_of_variant(m['value']),
    'value_text', cast(m['value'] as string),
    'value_number', try_variant_get(m['value'], '$', 'decimal(38,6)'),
    'value_zero', try_variant_get(m['value'], '$', 'double') = 0
))
"""

_IS_NUMBER = "(o.value_type rlike '^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$')"

_PERIOD_BLANK = "(o.period_text is null or o.period_text = '')"
_VALUE_BLANK = f"(o.value_text is null or o.value_text = '' and o.value_type = 'STRING' or ({_IS_NUMBER} and o.value_zero))"

_CANDIDATES = f"filter(objects, o -> o.has_period and not {_PERIOD_BLANK})"

_PERIOD_DATE = f"case when o.period_text rlike '{ISO_DATE_TEXT}' then try_to_date(o.period_text, 'yyyy-M-d') end"

_KEPT = f"""
transform(
    filter(objects, o -> o.has_period and not {_PERIOD_BLANK} and o.has_value and not {_VALUE_BLANK}),
    o -> named_struct(
        'period', {_PERIOD_DATE},
        'value', case
            when {_IS_NUMBER} then o.value_number
            when o.value_type = 'STRING' and o.value_text rlike '{DECIMAL_TEXT}'
                then try_cast(o.value_text as decimal(38,6))
        end))
"""

_REASON = f"""
case
    when objs is null or exists(objs, m -> m is null) then 'invalid_json'
    when exists(objects, o -> not o.has_period)
      or exists({_CANDIDATES}, o -> not o.has_value) then 'missing_key'
    when exists(kept, r -> r.period is null) then 'bad_date'
    when exists(kept, r -> r.value is null or abs(r.value) >= {MAX_MAGNITUDE}) then 'bad_value'
    when size(array_distinct(transform(kept, r -> r.period))) < size(kept) then 'duplicate_period'
end
"""


def _parse_objects():
    """The body's array of objects, or null.

    A JSON reader stops at the end of the first value and ignores what follows.
    Read as the only field of an object, a body with anything after its array fails.
    """
    wrapped = F.concat(F.lit('{"records":'), F.col("body"), F.lit("}"))
    fields = F.from_json(wrapped, RECORDS_TYPE, {"allowSingleQuotes": "false"})
    return F.when(F.size(fields) == 1, fields["records"])


def judge_extracts(extracts: DataFrame) -> DataFrame:
    """One row per landed file: its columns (without the body), ``reason`` and ``records``.

    ``reason`` is null for an accepted file. ``records`` holds the kept records
    ``(period date, value decimal(18,6))`` in file order; it is empty for
    rejected files, so nothing downstream can use their rows by mistake.
    """
    keep = [c for c in extracts.columns if c != "body"]
    parsed = evaluate_once(extracts.select(*keep, _parse_objects().alias("objs")))
    with_objects = parsed.select(*keep, "objs", F.expr(_OBJECTS).alias("objects"))
    with_kept = evaluate_once(with_objects.select(*keep, "objs", "objects", F.expr(_KEPT).alias("kept")))
    judged = evaluate_once(with_kept.select(*keep, F.expr(_REASON).alias("reason"), "kept"))
    return judged.select(
        *keep,
        "reason",
        F.when(
            F.col("reason").isNull(),
            F.expr(f"transform(kept, r -> named_struct('period', r.period, 'value', cast(r.value as {VALUE_TYPE})))"),
        )
        .otherwise(F.expr(f"cast(array() as array<struct<period:date,value:{VALUE_TYPE}>>)"))
        .alias("records"),
    )


def candidate_periods(extracts: DataFrame) -> DataFrame:
    """Kept-record periods of every file that parses as an array of objects, before any other check.

    Rows are ``(path, period)``; an unparseable period gives a null date. Used to
    find primary-key violations within a file.
    """
    parsed = evaluate_once(extracts.select("path", _parse_objects().alias("objs")))
    valid = parsed.where(F.expr("objs is not null and not exists(objs, m -> m is null)"))
    objects = valid.select("path", F.expr(_OBJECTS).alias("objects"))
    kept = objects.select(
        "path",
        F.expr(
            f"transform(filter(objects, o -> o.has_period and not {_PERIOD_BLANK} and o.has_value and not {_VALUE_BLANK}),"
            f" o -> {_PERIOD_DATE})"
        ).alias("periods"),
    )
    return kept.select("path", F.explode("periods").alias("period"))


def accepted_records(judged: DataFrame, *columns: str) -> DataFrame:
    """Explode the kept records of accepted files: ``columns`` plus ``period`` and ``value``."""
    return (
        judged.where(F.col("reason").isNull())
        .select(*columns, F.explode("records").alias("r"))
        .select(*columns, "r.period", "r.value")
    )
