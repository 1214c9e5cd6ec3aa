"""Streaming loads and views over landed files and report downloads.

Every stream keeps two kinds of state, both in the shared work folder: the
stream checkpoint (which files were consumed) and keyed "newest wins" state
(``fuelstar.streaming.state``). A micro-batch writes only its own winners, so
the final result does not depend on how files were split into batches or on
their arrival order, and replaying a batch changes nothing. The facts are
written once per run, after the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.functions.numbers import round_half_away
from fuelstar.operators.constraints import judge_file_constraints, region_keys
from fuelstar.operators.ledger import unprocessed
from fuelstar.operators.merge import FACT_VALUE_TYPE, latest_per_key
from fuelstar.operators.weighting import load_weights
from fuelstar.plans.store import FactStore, store_root
from fuelstar.sources.extracts import judge_extracts
from fuelstar.sources.reports import parse_reports
from fuelstar.sources.tables import Tables
from fuelstar.streaming.runner import file_stream, run_available
from fuelstar.streaming.state import NewestWins

FACT_KEYS = ["series_id", "period"]


def _stream_source(spark: SparkSession, t: Tables, name: str, files_per_batch: int | None) -> DataFrame:
    schema = getattr(t, name).schema
    # A pattern, not the bare path: the file source lists folders, and the pattern
    # matches both a single-file table and a folder of part files.
    return file_stream(spark, f"{t.folder}/{name}.parque[t]", schema, files_per_batch)


# --- landed series files ------------------------------------------------------------------


def stream_latest_values(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Current value of every series period from the newest accepted landed file, maintained as files land."""
    t = Tables(spark, data_dir)
    root = store_root(spark, "stream_latest_values", data_dir)
    state = NewestWins(spark, f"{root}/latest", FACT_KEYS, ["modified", "path"])

    def sink(batch: DataFrame, epoch: int) -> None:
        judged = judge_extracts(batch)
        records = judged.where(F.col("reason").isNull()).select(
            "series_id", "modified", "path", F.explode("records").alias("r")
        ).select("series_id", "r.period", "r.value", "modified", "path")
        # Only this batch's newest record per key is written.
        state.add(latest_per_key(records, FACT_KEYS, ["modified", "path"], ["value", "modified", "path"]), epoch)

    run_available(_stream_source(spark, t, "landed_extracts", files_per_batch), f"{root}/checkpoint", sink)
    state.compact()
    latest = state.read()
    if latest is None:
        return spark.createDataFrame([], "series_id string, period date, value decimal(18,6)")
    return latest.select("series_id", "period", "value")


def stream_load_series(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Load price and storage files into the fact store as they land; the end state equals the batch loads.

    Each micro-batch judges its files like the batch load, keeps the newest
    record per key, and merges those winners into a winners table by file age,
    so a late-arriving older file never overrides a newer one. The facts are
    the base store with all winners applied. Rejects and ledger rows
    are written per batch id, after the data.
    """
    t = Tables(spark, data_dir)
    root = store_root(spark, "stream_load_series", data_dir)
    store = FactStore(spark, t, root)
    winners = NewestWins(spark, f"{root}/winners", FACT_KEYS, ["modified", "path"])
    base_ledger = t.file_ledger.select("source", "path")
    regions = t.region_seed

    def sink(batch: DataFrame, epoch: int) -> None:
        fresh = unprocessed(judge_extracts(batch.where(F.col("source").isin("price", "storage"))), base_ledger)
        judged = judge_file_constraints(fresh, t.series_catalog, regions).persist()
        records = judged.where(F.col("load_reason").isNull()).select(
            "series_id", "region_key", "modified", "path", F.explode("records").alias("r")
        ).select("series_id", "r.period", "r.value", "region_key", "modified", "path")
        store.rejects_log("series").write(
            judged.where(F.col("load_reason").isNotNull()).select("source", "path", F.col("load_reason").alias("reason")),
            f"epoch-{epoch}",
        )
        winners.add(latest_per_key(records, FACT_KEYS, ["modified", "path"], ["value", "region_key", "modified", "path"]), epoch)
        store.ledger_log.write(
            judged.select("source", "path", F.when(F.col("load_reason").isNull(), "loaded").otherwise("rejected").alias("status")),
            f"epoch-{epoch}",
        )
        judged.unpersist()

    run_available(_stream_source(spark, t, "landed_extracts", files_per_batch), f"{root}/checkpoint", sink)
    return _publish_facts(store, winners, lambda w: w.select(*FACT_KEYS, "value", "region_key"))


def _publish_facts(store: FactStore, winners: NewestWins, as_batch) -> DataFrame:
    """Compact the winners and merge them into the facts, unless a run with the same winners was finished before.

    The epoch that the facts cover is recorded after it is written, so a run
    that stopped anywhere in between is made up for by the next one.
    """
    winners.compact()
    current = winners.read()
    covered = f"epoch-{winners.through()}"
    if current is not None and not store.published_log.has(covered):
        store.merge(as_batch(current))
        store.published_log.write(store.spark.range(1), covered)
    return store.current_facts()


# --- report downloads -----------------------------------------------------------------------


def stream_load_reports(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Load heating and cooling report downloads into the fact store as a restartable stream.

    Only reports that carry a value compete for a week, so the result does not
    depend on the batch split: per (series, week) the usable report with the
    latest fetch time (then greatest url) among those with a mean wins.
    """
    t = Tables(spark, data_dir)
    root = store_root(spark, "stream_load_reports", data_dir)
    store = FactStore(spark, t, root)
    winners = NewestWins(spark, f"{root}/winners", FACT_KEYS, ["fetched_at", "url"])
    weights = load_weights(t.area_weights)
    base_ledger = t.file_ledger.select("source", "path")
    seeded = region_keys(t.region_seed)
    region_series = t.series_catalog.where(F.col("source").isin("heating", "cooling")).select(
        "series_id", F.col("source").alias("product"), "region_code"
    ).join(seeded, "region_code")

    def sink(batch: DataFrame, epoch: int) -> None:
        ok = batch.where(F.col("status") == 200)
        measured = parse_reports(ok, weights).select("product", "url", "fetched_at", "week_end", "regions", "reason")
        # The ledger key is (product, url): a URL can be listed under both products.
        processed = base_ledger.select(F.col("source").alias("product"), F.col("path").alias("url"))
        parsed = measured.join(processed, ["product", "url"], "left_anti").persist()
        means = parsed.where(F.col("reason").isNull()).select(
            "product", "url", "fetched_at", "week_end", F.explode("regions").alias("g")
        ).select("product", "url", "fetched_at", F.col("week_end").alias("period"), "g.region_code", "g.mean")
        valued = means.where(F.col("mean").isNotNull()).join(region_series, ["product", "region_code"]).select(
            "series_id", "period", "mean", "region_key", "fetched_at", "url"
        )
        rejected = parsed.where(F.col("reason").isNotNull()).select(
            F.col("product").alias("source"), F.col("url").alias("path"), "reason"
        ).distinct()
        store.rejects_log("reports").write(rejected, f"epoch-{epoch}")
        winners.add(latest_per_key(valued, FACT_KEYS, ["fetched_at", "url"], ["mean", "region_key", "fetched_at", "url"]), epoch)
        flagged = rejected.select("source", "path", F.lit(True).alias("_bad")).distinct()
        ledger = parsed.select(F.col("product").alias("source"), F.col("url").alias("path")).distinct().join(
            flagged, ["source", "path"], "left"
        ).select("source", "path", F.when(F.col("_bad"), "rejected").otherwise("loaded").alias("status"))
        store.ledger_log.write(ledger, f"epoch-{epoch}")
        parsed.unpersist()

    run_available(_stream_source(spark, t, "report_files", files_per_batch), f"{root}/checkpoint", sink)
    return _publish_facts(
        store, winners,
        lambda w: w.select(*FACT_KEYS, round_half_away(F.col("mean")).cast(FACT_VALUE_TYPE).alias("value"), "region_key"),
    )


def stream_current_report_poll(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per region and week of the polled current report: the latest poll's mean and the number of polls.

    A streaming aggregation: polls are deduplicated by (url, fetch time, region)
    and aggregated per (region, week) in the checkpointed state store, and each
    micro-batch's updated groups are merged into the result table.
    """
    t = Tables(spark, data_dir)
    root = store_root(spark, "stream_current_report_poll", data_dir)
    state = NewestWins(spark, f"{root}/polls", ["region_code", "week_end"], ["_epoch"])
    weights = load_weights(t.area_weights)
    polls = _stream_source(spark, t, "report_files", files_per_batch).where(F.col("url").endswith("/current.txt"))
    parsed = parse_reports(polls, weights).where(F.col("reason").isNull())
    per_region = parsed.select("url", "fetched_at", "week_end", F.explode("regions").alias("g")).select(
        "url", "fetched_at", "week_end", "g.region_code", "g.mean"
    ).dropDuplicates(["url", "fetched_at", "region_code"])
    grouped = per_region.groupBy("region_code", "week_end").agg(
        F.max_by(F.struct("mean", "fetched_at"), "fetched_at").alias("latest"),
        F.count(F.lit(1)).alias("polls"),
    ).select("region_code", "week_end", F.col("latest.mean").cast("decimal(6,2)").alias("mean"),
             F.col("latest.fetched_at").alias("fetched_at"), "polls")

    def sink(batch: DataFrame, epoch: int) -> None:
        # Updated groups carry their full running aggregate, so the newest row per key replaces the old one.
        state.add(batch.withColumn("_epoch", F.lit(epoch)), epoch)

    run_available(grouped, f"{root}/checkpoint", sink, output_mode="update")
    state.compact()
    result = state.read()
    if result is None:
        return spark.createDataFrame([], "region_code string, week_end date, mean decimal(6,2), fetched_at timestamp, polls bigint")
    return result.select("region_code", "week_end", "mean", "fetched_at", "polls")
