"""Paged downloads against a made-up API that counts what it is asked."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fuelstar.plans.poll import SeriesPoll, run_polls
from fuelstar.plans.source import whole_series
from fuelstar.sources.paged_api import PagedSeriesSource, read_requests

DAYS = [(dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(40)]


class Api:
    """Serves 40 days of every series; the series' names say what goes wrong."""

    def __init__(self, log=None, until="9999", broken=()):
        self.log, self.until, self.broken = log, until, broken

    def __call__(self, series_id, start, end, offset, length):
        if self.log:
            with open(self.log, "a") as file:
                file.write(json.dumps([series_id, start, end, offset]) + "\n")
        if series_id == "raises" and offset:
            raise OSError("made up")
        if series_id == "repeats":
            offset = 0
        if series_id in self.broken and offset:
            return 500, None
        days = [d for d in DAYS if start <= d <= min(end, self.until)][::-1]
        return 200, json.dumps({"response": {"data": [{"period": d, "value": d[-2:]} for d in days[offset : offset + length]]}})


def logged(series_id, start, end, offset, length):
    """A series' name ends with the file that its requests are logged in, which reaches every worker."""
    return Api(series_id.partition("|")[2])(series_id, start, end, offset, length)


def test_a_failing_series_leaves_the_others_alone(spark):
    names = ["a", "raises", "repeats", "b"]
    requests = spark.createDataFrame([(n, "2024-01-05", "2024-12-31") for n in names], "series_id string, start string, end string")
    rows = read_requests(requests, Api(), 10)
    assert {r.series_id for r in rows.where("pos is null").collect()} == {"raises", "repeats"}
    got = whole_series(rows).groupBy("series_id").agg(F.count("*"), F.min("period"), F.max("page_offset")).collect()
    assert sorted(map(tuple, got)) == [(n, 36, "2024-01-05", 30) for n in "ab"]


def test_few_requests_still_run_in_many_tasks(spark):
    requests = spark.range(50).selectExpr("cast(id as string) series_id", "'2024-02-09' start", "'2024-12-31' end")
    tasks = read_requests(requests, Api(), 10).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 4 and sum(task["count"] for task in tasks) == 50


def test_filters_reduce_the_requests(spark, scratch):
    log = f"{scratch}/log"
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedSeriesSource)
    requests = [{"series_id": f"{n}|{log}", "start": "2024-01-01", "end": "2024-02-09", "length": 10} for n in "abcd"]
    reader = spark.read.format("paged_series").option("fetcher", "tests.test_paged_api:logged")
    table = reader.option("requests", json.dumps(requests)).load()

    def read(condition):
        open(log, "w").close()
        rows = table.where(condition).collect()
        return rows, [json.loads(line) for line in open(log)]

    rows, asked = read("true")
    assert len(rows) == 160 and len(asked) == 4 * 5
    rows, asked = read(f"series_id = 'b|{log}' and period >= '2024-02-01' and period < '2024-02-05'")
    assert [r.period for r in rows] == ["2024-02-04", "2024-02-03", "2024-02-02", "2024-02-01"]
    assert [request[1:] for request in asked] == [["2024-02-01", "2024-02-05", 0], ["2024-02-01", "2024-02-05", 10]]
    assert read("series_id in ('x', 'y')") == ([], [])


def test_polls_ask_only_for_what_is_new(spark, scratch):
    series = spark.createDataFrame([("a", "daily"), ("b", "weekly"), ("raises", "daily")], "series_id string, frequency string")
    poll, log = SeriesPoll(spark, scratch, series, page_length=10), f"{scratch}/log"
    first, second, third = dt.datetime(2024, 1, 25), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 9)
    poll.poll(first, Api(until="2024-01-25"))
    # One page of b fails in the second poll only.
    small = lambda at: Api(log, until=at.date().isoformat(), broken=("b",) if at == second else ())
    values = {(r.series_id, r.period.isoformat()): r for r in run_polls(poll, [third, first, second], small).collect()}
    starts = [tuple(json.loads(line)[:2]) for line in open(log) if json.loads(line)[3] == 0 and "raises" not in line]
    assert sorted(starts) == [("a", "2024-01-04"), ("a", "2024-01-11"), ("b", "2023-12-28"), ("b", "2023-12-28")]
    assert {s for s, _ in values} == {"a", "b"} and len([k for k in values if k[0] == "a"]) == 40
    assert (values["a", "2024-01-03"].fetches, values["a", "2024-01-05"].fetches, values["a", "2024-01-20"].fetches) == (1, 2, 3)
    assert (values["b", "2024-01-03"].fetches, values["b", "2024-02-09"].polled_at) == (2, third)

    before = sorted(poll.values().collect())
    assert sorted(run_polls(poll, [first, second, third], lambda at: None).collect()) == before
