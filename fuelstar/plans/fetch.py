"""The weekly report run: find listed reports that no run has processed, download them, load what changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.operators.merge import describe_changes
from fuelstar.operators.weighting import load_weights
from fuelstar.plans.crawl import manifest
from fuelstar.plans.loads import commit_new, report_load
from fuelstar.plans.store import FactStore, store_root
from fuelstar.sources.fetching import Fetch, fetch_urls
from fuelstar.sources.tables import Tables, VersionedTable

PRODUCTS = ("heating", "cooling")


def fetch_listed(store: FactStore, pages: DataFrame, fetch: Fetch, pause: float = 1.0, attempts: int = 3) -> DataFrame:
    """Download every report that the archive ``pages`` list and the ledger lacks, by its exact URL.

    Returns the requests as they were written, one row per URL asked: url,
    attempts, status, error and the body as it came. Failed ones stay out of the
    ledger, so the next run asks again.
    """
    processed = store.current_ledger().select(F.col("path").alias("url")).distinct()
    asked = manifest(pages).select("url").distinct().join(processed, "url", "left_anti")
    log = VersionedTable(store.spark, f"{store.root}/requests")
    return log.read(log.write(fetch_urls(asked, fetch, pause, attempts)))


def load_downloads(store: FactStore, downloads: DataFrame, catalog: DataFrame, area_weights: DataFrame) -> DataFrame:
    """Load ``downloads`` (url, name, product, fetched_at, status, body) and return only the values that changed.

    One row per changed (series_id, period): region_key, change (``insert`` or
    ``update``), old_value, new_value and the url of the report it comes from.
    Rejects are written first, then the changes, the facts and the ledger.
    """
    ledger, regions, weights = store.current_ledger(), store.current_regions(), load_weights(area_weights)
    steps = [(p, report_load(ledger, downloads, weights, catalog, regions, p)) for p in PRODUCTS]
    winners = reduce(DataFrame.unionByName, [step.winners for _, step in steps])
    log = VersionedTable(store.spark, f"{store.root}/changes")
    changes = log.read(log.write(describe_changes(store.current_facts(), winners, "url")))
    commit_new(store, steps, "fetch")
    return changes


def fetch_new_reports(
    spark: SparkSession, data_dir: str, fetch: Fetch, pause: float = 1.0, attempts: int = 3, encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Download and load all reports that the archive lists and no run has processed.

    ``fetch`` asks one URL, see ``fuelstar.sources.fetching``. The product is the
    folder of the archive that a report lies in, and its time is the run's.
    """
    t = Tables(spark, data_dir)
    store = FactStore(spark, t, store_root(spark, "fetch_new_reports", data_dir))
    requests = fetch_listed(store, t.listing_pages, fetch, pause, attempts)
    downloads = requests.where(F.col("status") == 200).select(
        "url",
        F.element_at(F.split("url", "/"), -1).alias("name"),
        F.regexp_extract("url", "/archive/([^/]+)/", 1).alias("product"),
        F.lit(spark.sql("select localtimestamp() as now").first().now).alias("fetched_at"),
        "status",
        F.decode("body", encoding).alias("body"),
    )
    return load_downloads(store, downloads, t.series_catalog, t.area_weights)
