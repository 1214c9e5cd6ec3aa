import os

from pyspark.sql import functions as F
from fuelstar.streaming import jobs
from tests.conftest import data_dir


def split_copy(spark, folder, target, table, parts, order):
    """Write ``table`` as ``parts`` files in ``order`` so a stream sees it in several micro-batches."""
    df = spark.read.parquet(f"{folder}/{table}.parquet").orderBy(*order)
    df.repartitionByRange(parts, *order).write.parquet(f"{target}/{table}.parquet")


def copy_tables(spark, folder, target, names):
    for name in names:
        if not os.path.exists(f"{target}/{name}.parquet"):
            spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")


def test_stream_reports_split_independent(spark, scratch):
    folder = data_dir("sf0.01")
    a, b = f"{scratch}/a", f"{scratch}/b"
    names = ["observations", "file_ledger", "series_catalog", "region_seed", "area_weights"]
    split_copy(spark, folder, a, "report_files", 4, [F.desc("fetched_at")])
    split_copy(spark, folder, b, "report_files", 3, ["url"])
    copy_tables(spark, folder, a, names)
    copy_tables(spark, folder, b, names)
    one = jobs.stream_load_reports(spark, a, files_per_batch=1)
    two = jobs.stream_load_reports(spark, b, files_per_batch=2)
    assert sorted(one.collect()) == sorted(two.collect())


def test_current_poll_split_independent(spark, scratch):
    folder = data_dir("sf0.01")
    a, b = f"{scratch}/a", f"{scratch}/b"
    split_copy(spark, folder, a, "report_files", 4, [F.desc("fetched_at")])
    split_copy(spark, folder, b, "report_files", 2, ["fetched_at"])
    copy_tables(spark, folder, a, ["area_weights"])
    copy_tables(spark, folder, b, ["area_weights"])
    one = jobs.stream_current_report_poll(spark, a, files_per_batch=1)
    two = jobs.stream_current_report_poll(spark, b, files_per_batch=1)
    assert one.count() > 0
    assert sorted(one.collect()) == sorted(two.collect())
