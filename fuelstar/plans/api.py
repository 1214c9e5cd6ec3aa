"""Jobs over recorded API responses: unwrap pages, assemble complete extracts, report failed requests.

A page body is an envelope ``{"response": {"data": [records], ...}, ...}``.
Records are kept as compact JSON text in their original field order, so a
landed extract is exactly the concatenation of its pages' ``data`` arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.functions.text import extract_file_name
from fuelstar.operators.constraints import judge_file_constraints
from fuelstar.operators.merge import FACT_KEYS, describe_changes, latest_per_key
from fuelstar.plans.store import FactStore, store_root
from fuelstar.sources.extracts import accepted_records, judge_extracts
from fuelstar.sources.named_files import write_named_files
from fuelstar.sources.tables import Tables, VersionedTable

# Stands before a number while the body is read as text; a private-use character that no feed sends.
NUMBER = "\ue000"
ENVELOPE = "response struct<data: array<string>>"
PAGE_KEYS = ["request_id", "mode", "series_id", "start_period", "end_period", "page_offset", "page_length", "requested_at", "status"]


def _quote_numbers(body: Column) -> Column:
    """Turn number values into marked strings, because a JSON reader rewrites numbers (7.20 becomes 7.2).

    The pattern steps over whole strings, so text that looks like a field inside a string stays as it is.
    """
    marked = F.regexp_replace(body, r'("(?:[^"\\]|\\.)*+"(?:\s*:\s*)?+)(-?[0-9][0-9.eE+\-]*+)?+', "$1\u0001$2\u0001")
    return F.regexp_replace(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), "\u0001([^\u0001]*)\u0001", f'"{NUMBER}$1"')


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Exact repeated page rows once, with the envelope's ``data`` parsed (null when the body is not an envelope).

    Rows are grouped by their small columns plus a hash and length of the
    body, so only one copy of each body crosses the shuffle per task.
    """
    grouped = pages.groupBy(*PAGE_KEYS, F.xxhash64("body").alias("_h"), F.length("body").alias("_n")).agg(
        F.any_value("body").alias("body")
    )
    return grouped.select(*PAGE_KEYS, F.from_json(_quote_numbers(F.col("body")), ENVELOPE).getField("response").getField("data").alias("data"))


def unwrap_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every successful page, with its 0-based position and its period and value as text."""
    pages = distinct_pages(Tables(spark, data_dir).api_pages).where(F.col("status") == 200)
    records = pages.select("request_id", "page_offset", "series_id", F.posexplode("data").alias("pos", "rec"))
    return records.select(
        "request_id", "page_offset", F.col("pos").cast("int"), "series_id",
        *[F.replace(F.get_json_object("rec", f"$.{name}"), F.lit(NUMBER), F.lit("")).alias(name) for name in ("period", "value")],
    ).dropDuplicates(["request_id", "page_offset", "pos"])


def judge_requests(pages: DataFrame) -> DataFrame:
    """Per request: whether it is complete, why not, and its records in offset order.

    A backfill is complete when every page is a 200 with a parseable envelope and
    the pages at offsets 0, L, 2L, ... reach one whose data is empty. A window
    request is complete when its page is. A request's pages hold one series'
    history, so gathering them is bounded by the calendar span.
    """
    p = distinct_pages(pages)
    ok = (F.col("status") == 200) & F.col("data").isNotNull()
    # One entry per offset: a page recorded twice counts as good only if every copy is.
    per_offset = p.groupBy("request_id", "page_offset").agg(
        F.first("series_id").alias("series_id"),
        F.first("mode").alias("mode"),
        F.first("start_period").alias("start_period"),
        F.first("end_period").alias("end_period"),
        F.first("page_length").alias("page_length"),
        F.min(ok).alias("ok"),
        F.max(F.col("status") != 200).alias("failed"),
        F.max("requested_at").alias("requested_at"),
        F.min_by("status", F.when(F.col("status") != 200, F.lit(0)).otherwise(F.lit(1))).alias("status"),
        F.max_by("data", F.struct(ok, p["requested_at"])).alias("data"),
    )
    empty = F.col("ok") & (F.size("data") == 0)
    per = per_offset.groupBy("request_id").agg(
        F.first("series_id").alias("series_id"),
        F.first("mode").alias("mode"),
        F.first("start_period").alias("start_period"),
        F.first("end_period").alias("end_period"),
        F.first("page_length").alias("page_length"),
        F.min_by("status", F.when(F.col("failed"), F.col("page_offset"))).alias("first_bad_status"),
        F.max("failed").alias("http_error"),
        F.max("requested_at").alias("modified"),
        F.min("ok").alias("all_ok"),
        F.min(F.when(empty, F.col("page_offset"))).alias("end_offset"),
        F.count(F.lit(1)).alias("pages"),
        F.array_sort(F.collect_list(F.struct("page_offset", "data"))).alias("parts"),
    )
    end, length = F.col("end_offset"), F.col("page_length")
    before_end = F.filter("parts", lambda x: x["page_offset"] <= end)
    offsets = F.array_distinct(F.transform(before_end, lambda x: x["page_offset"]))
    contiguous = (
        end.isNotNull()
        & (length > 0)
        & (F.pmod(end, length) == 0)
        & F.forall(offsets, lambda o: F.pmod(o, length) == 0)
        & (F.size(offsets) == (end / length).cast("int") + 1)
    )
    window = F.col("mode") == "window"
    complete = F.when(window, ~F.col("http_error") & F.col("all_ok") & (F.col("pages") == 1)).otherwise(
        ~F.col("http_error") & F.col("all_ok") & contiguous
    )
    reason = (
        F.when(complete, F.lit(None).cast("string"))
        .when(F.col("http_error"), "http_error")
        .when(~window & ~contiguous, "incomplete")
        .when(window & (F.col("pages") != 1), "incomplete")
        .otherwise("bad_body")
    )
    used = F.when(window, F.col("parts")).otherwise(before_end)
    records = F.flatten(F.transform(used, lambda x: x["data"]))
    return per.select(
        "request_id", "series_id", "mode", "start_period", "end_period",
        reason.alias("reason"),
        F.when(F.col("http_error"), F.col("first_bad_status")).alias("first_bad_status"),
        F.col("pages").cast("int").alias("pages"),
        "modified",
        records.alias("records"),
    )


def _name(mode: Column) -> Column:
    return extract_file_name(F.col("series_id"), F.col("start_period"), F.col("end_period"), mode == "backfill")


def assemble_extracts(pages: DataFrame) -> DataFrame:
    """One extract per complete request: its records as the text of one JSON array, named by series and dates."""
    judged = judge_requests(pages).where(F.col("reason").isNull())
    return judged.select(
        "request_id", "series_id", _name(F.col("mode")).alias("name"),
        F.size("records").cast("int").alias("n_records"),
        F.regexp_replace(F.concat(F.lit("["), F.array_join("records", ","), F.lit("]")), f'"{NUMBER}([^"]*)"', "$1").alias("records"),
        "modified",
    )


def land_extracts(extracts: DataFrame, root: str, newest_by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Write the extracts as a table, and as one JSON file per name the one that is greatest by ``newest_by``.

    Returns the table of all extracts and that of the landed ones, both read back.
    """
    spark = extracts.sparkSession
    extracts.write.mode("overwrite").parquet(f"{root}/extracts")
    written = spark.read.parquet(f"{root}/extracts")
    newest = latest_per_key(written, ["name"], newest_by, ["series_id", "modified", "records"])
    newest.write.mode("overwrite").parquet(f"{root}/newest")
    landed = spark.read.parquet(f"{root}/newest")
    write_named_files(landed.select("name", F.col("records").alias("body")), f"{root}/landed")
    return written, landed


def assemble_backfill_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed extract per complete request; written as one JSON array file per extract name.

    Of several requests with the same name the one with the greatest id, the latest, is landed.
    """
    root = store_root(spark, "assemble_backfill_extracts", data_dir)
    written, _ = land_extracts(assemble_extracts(Tables(spark, data_dir).api_pages), root, ["request_id"])
    return written.drop("modified")


def load_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the complete API responses as files, load them, and return only the values that changed the fact store.

    Files are judged like any landed file; rejected ones are listed with a reason.
    A new version of the facts is written only if a value changed, so a second
    run over the same responses returns nothing.
    """
    t = Tables(spark, data_dir)
    store = FactStore(spark, t, store_root(spark, "load_api_responses", data_dir))
    _, landed = land_extracts(assemble_extracts(t.api_pages), store.root, ["modified", "request_id"])
    fetched = t.series_catalog.where(F.col("source").isin("price", "storage")).select("series_id", "source")
    files = landed.withColumnsRenamed({"name": "path", "records": "body"})
    judged = judge_file_constraints(judge_extracts(files).join(fetched, "series_id"), t.series_catalog, t.region_seed).persist()
    store.rejects_log("api").write(
        judged.where(F.col("load_reason").isNotNull()).select("source", "path", F.col("load_reason").alias("reason")), "latest"
    )
    accepted = judged.where(F.col("load_reason").isNull())
    records = accepted_records(accepted, "series_id", "region_key", "modified", "path")
    winners = latest_per_key(records, FACT_KEYS, ["modified", "path"], ["value", "region_key"])

    changes = describe_changes(store.current_facts(), winners)
    log = VersionedTable(spark, f"{store.root}/changes")
    written = log.read(log.write(changes))
    judged.unpersist()
    if not written.isEmpty():
        store.merge(written.withColumnRenamed("new_value", "value"))
    return written


def failed_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot become an extract, with the reason, so they can be fetched again."""
    judged = judge_requests(Tables(spark, data_dir).api_pages).where(F.col("reason").isNotNull())
    return judged.select("request_id", "series_id", "mode", "reason", "first_bad_status", "pages")
