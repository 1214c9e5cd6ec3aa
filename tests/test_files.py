"""Raw files scanned from a folder judge exactly like the same bodies read from a table."""

import os

from fuelstar.operators.weighting import load_weights
from fuelstar.sources.extracts import judge_extracts
from fuelstar.sources.files import landed_extract_files, report_download_files, scan_files
from fuelstar.sources.reports import parse_reports
from tests.conftest import data_dir


def test_extract_files_round_trip(spark, scratch):
    table = spark.read.parquet(f"{data_dir('odd')}/landed_extracts.parquet")
    rows = table.select("path", "series_id", "body").collect()
    for r in rows:
        target = os.path.join(scratch, "raw", r.series_id, os.path.basename(r.path))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as f:
            f.write(r.body)
    scanned = landed_extract_files(spark, os.path.join(scratch, "raw"), "price")
    by_name = {
        (r.series_id, os.path.basename(r.path)): (r.reason, [tuple(x) for x in r.records])
        for r in judge_extracts(scanned).collect()
    }
    expected = {
        (r.series_id, os.path.basename(r.path)): (r.reason, [tuple(x) for x in r.records])
        for r in judge_extracts(table).collect()
    }
    # Empty files are skipped by the file source, as they are not extracts.
    expected = {k: v for k, v in expected.items() if k in by_name or next(x for x in rows if (x.series_id, os.path.basename(x.path)) == k).body}
    assert by_name == expected


def test_report_files_round_trip(spark, scratch):
    folder = data_dir("sf0.01")
    table = spark.read.parquet(f"{folder}/report_files.parquet").where("status = 200 and product = 'heating'")
    rows = table.dropDuplicates(["url", "fetched_at"]).collect()[:120]
    for i, r in enumerate(rows):
        with open(os.path.join(scratch, f"r{i:04d}.txt"), "wb") as f:
            f.write(r.body.encode("latin-1", errors="replace"))
    weights = load_weights(spark.read.parquet(f"{folder}/area_weights.parquet"))
    scanned = {os.path.basename(r.url): (r.reason, r.week_end, [tuple(g) for g in r.regions])
               for r in parse_reports(report_download_files(spark, scratch, "heating"), weights).collect()}
    named = spark.createDataFrame(
        [(f"r{i:04d}.txt", r.fetched_at, "heating", "n", 200, r.body) for i, r in enumerate(rows) if r.body],
        "url string, fetched_at timestamp, product string, name string, status int, body string",
    )
    from_table = {r.url: (r.reason, r.week_end, [tuple(g) for g in r.regions]) for r in parse_reports(named, weights).collect()}
    assert from_table and scanned == from_table


def test_scan_files_lists_one_folder(spark, scratch):
    os.makedirs(os.path.join(scratch, "sub"))
    for name, text in [("a.txt", "one"), ("b.dat", "two"), ("_hidden.txt", "x"), ("sub/c.txt", "three")]:
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    got = sorted((os.path.basename(r.path), r.body) for r in scan_files(spark, scratch).collect())
    assert got == [("a.txt", "one"), ("b.dat", "two")]
