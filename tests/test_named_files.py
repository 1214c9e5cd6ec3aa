import os

import pytest

from fuelstar.sources.files import archive_name, read_archive
from fuelstar.sources.named_files import write_named_files
from pyspark.sql import functions as F


def tree(folder):
    return {
        os.path.relpath(os.path.join(at, name), folder): open(os.path.join(at, name), "rb").read()
        for at, _, names in os.walk(folder) for name in names
    }


def test_files_have_their_names_and_exactly_their_bodies(spark, scratch):
    rows = [("a.txt", "x\r\n\fé"), ("deep/er/b", ""), ("deep/c d+%20", "[1]")]
    write_named_files(spark.createDataFrame(rows, "name string, body string").repartition(3), scratch)
    assert tree(scratch) == {name: body.encode() for name, body in rows}
    write_named_files(spark.createDataFrame([("a.txt", b"\xff")], "name string, body binary"), scratch)
    assert tree(scratch) == {name: body.encode() for name, body in rows} | {"a.txt": b"\xff"}


@pytest.mark.parametrize("name, body", [("../up", "x"), ("/top", "x"), (None, "x"), ("good", None)])
def test_a_failed_write_leaves_no_file(spark, scratch, name, body):
    rows = spark.createDataFrame([("fine", "x"), (name, body)], "name string, body string")
    with pytest.raises(Exception):
        write_named_files(rows.repartition(1), scratch)
    assert tree(scratch) == {}


def test_archive_names_keep_what_is_known(spark, scratch):
    rows = [("price", "A/é", "raw/p~1/x.txt", "2026-01-02 03:04:05.123456", "one"), ("price", None, "http://h/a b?c=%20", "2026-01-02 00:00:00", "")]
    table = spark.createDataFrame(rows, "source string, series_id string, path string, modified string, body string")
    table = table.withColumn("modified", F.col("modified").cast("timestamp_ntz"))
    name = archive_name(*map(F.col, ("source", "series_id", "modified", "path")))
    write_named_files(table.select(name.alias("name"), "body"), scratch)
    got = {tuple(r) for r in read_archive(spark, scratch, "price").collect()}
    assert got == {(r.source, r.series_id or "-", r.path, r.modified, r.body) for r in table.collect()}
    assert read_archive(spark, scratch, "storage").collect() == []


def test_archives_are_listed_inside_the_tasks(spark, scratch):
    numbers = spark.range(300).selectExpr("'price' source", "'A' series_id", "timestamp_ntz'2026-01-02' modified", "concat('p/', id) path", "'x' body")
    name = archive_name(*map(F.col, ("source", "series_id", "modified", "path")))
    write_named_files(numbers.select(name.alias("name"), "body"), scratch)
    files = read_archive(spark, scratch, "price")
    assert files.inputFiles() == []  # Spark's driver knows of no single file
    assert files.select("path").distinct().count() == 300
    folders = os.listdir(f"{scratch}/price")
    assert len(folders) > 100 and max(len(os.listdir(f"{scratch}/price/{folder}")) for folder in folders) < 10


def test_files_join_those_already_in_their_folder(spark, scratch):
    for rows in [("a/b/one", "1"), ("a/b/two", "2")], [("a/b/two", "new"), ("a/c/three", "3")]:
        write_named_files(spark.createDataFrame(rows, "name string, body string").repartition(2), scratch)
    assert tree(scratch) == {"a/b/one": b"1", "a/b/two": b"new", "a/c/three": b"3"}
