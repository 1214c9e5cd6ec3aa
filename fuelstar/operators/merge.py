"""Keyed merges: last-wins resolution, change classification and the upsert into the fact store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_KEYS = ["series_id", "period"]
FACT_COLUMNS = ["series_id", "region_key", "period", "value"]
FACT_VALUE_TYPE = "decimal(18,6)"


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """For each key, the ``carry`` columns of the row that is greatest by ``order`` (compared left to right).

    Uses ``max_by`` so the map side keeps one candidate per key before the
    shuffle: a key with many rows (a hot series) costs one row per task, never a
    whole group in one place.
    """
    picked = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])).alias("_win")
    )
    return picked.select(*keys, *[F.col(f"_win.{c}").alias(c) for c in carry])


def upsert(store: DataFrame, batch: DataFrame, keys: Sequence[str] = FACT_KEYS) -> DataFrame:
    """Insert new keys, overwrite the value of existing ones, delete nothing.

    ``store`` has ``series_id, region_key, period, value``; ``batch`` has the keys,
    ``value`` and ``region_key`` (used only for new keys; existing rows keep
    theirs). A presence flag, not ``coalesce``, picks the side, so an update to a
    null value is applied.
    """
    s = store.select(*keys, F.col("region_key").alias("_s_region"), F.col("value").alias("_s_value"), F.lit(True).alias("_in_store"))
    b = batch.select(*keys, F.col("region_key").alias("_b_region"), F.col("value").alias("_b_value"), F.lit(True).alias("_in_batch"))
    joined = s.join(b, list(keys), "full_outer")
    return joined.select(
        "series_id",
        F.when(F.col("_in_store"), F.col("_s_region")).otherwise(F.col("_b_region")).cast("int").alias("region_key"),
        "period",
        F.when(F.col("_in_batch"), F.col("_b_value")).otherwise(F.col("_s_value")).cast(FACT_VALUE_TYPE).alias("value"),
    )


def only_changes(store: DataFrame, batch: DataFrame, keys: Sequence[str] = FACT_KEYS) -> DataFrame:
    """The rows of ``batch`` whose key is new in ``store`` or has another value there."""
    old = store.select(*keys, F.col("value").cast(FACT_VALUE_TYPE).alias("_old"), F.lit(True).alias("_stored"))
    same = F.col("_stored") & F.col("_old").eqNullSafe(F.col("value").cast(FACT_VALUE_TYPE))
    return batch.join(old, list(keys), "left").where(~F.coalesce(same, F.lit(False))).drop("_old", "_stored")


def describe_changes(store: DataFrame, batch: DataFrame, *carry: str) -> DataFrame:
    """The rows of ``batch`` that change ``store``, with what they change, and the columns ``carry`` of ``batch``.

    ``change`` is ``insert`` or ``update``; ``region_key`` is the stored one where there is one.
    """
    stored = store.select(
        *FACT_KEYS, F.col("region_key").alias("_region"), F.col("value").cast(FACT_VALUE_TYPE).alias("old_value"),
        F.lit(True).alias("_stored"),
    )
    new = batch.withColumn("new_value", F.col("value").cast(FACT_VALUE_TYPE)).drop("value")
    joined = new.join(stored, FACT_KEYS, "left")
    same = F.coalesce(F.col("_stored") & F.col("old_value").eqNullSafe(F.col("new_value")), F.lit(False))
    return joined.where(~same).select(
        *FACT_KEYS,
        F.when(F.col("_stored"), F.col("_region")).otherwise(F.col("region_key")).cast("int").alias("region_key"),
        F.when(F.col("_stored"), "update").otherwise("insert").alias("change"),
        "old_value", "new_value", *carry,
    )


def classify_changes(store: DataFrame, batch: DataFrame, keys: Sequence[str] = FACT_KEYS) -> DataFrame:
    """One row per batch key: ``insert``, ``update`` or ``unchanged`` (null-safe, numeric comparison)."""
    s = store.select(*keys, F.col("value").alias("old_value"), F.lit(True).alias("_in_store"))
    b = batch.select(*keys, F.col("value").alias("new_value"))
    joined = b.join(s, list(keys), "left")
    action = (
        F.when(F.col("_in_store").isNull(), "insert")
        .when(F.col("old_value").eqNullSafe(F.col("new_value")), "unchanged")
        .otherwise("update")
    )
    return joined.select(
        *keys,
        action.alias("action"),
        F.col("old_value").cast(FACT_VALUE_TYPE).alias("old_value"),
        F.col("new_value").cast(FACT_VALUE_TYPE).alias("new_value"),
    )
