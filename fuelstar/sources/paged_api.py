"""Reading API series in pages until an empty page, many series at once inside the tasks.

A request names a series and its first and last period. It is answered by pages at
offsets 0, L, 2L, ...; the first page whose ``response.data`` is empty ends it. Any
failed page (an exception, a status other than 200, an unreadable body or a page that
repeats the one before it) discards the whole request: it gives a single row without
``pos``, by which ``whole_series`` drops the other requests of the same series too.

There are two ways in. ``read_requests`` takes a table of requests of any size. The
data source ``paged_series`` takes a short list of them as an option and narrows it by
the query's filters, so that ``where("series_id = 'A' and period >= '2024-01-01'")``
asks for nothing else; this needs ``spark.sql.python.filterPushdown.enabled``.
"""

from __future__ import annotations

import importlib
import json
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

SCHEMA = "series_id string, start_period string, end_period string, page_offset int, pos int, period string, value string"
NAMES = [column.split()[0] for column in SCHEMA.split(", ")]

# (series_id, start, end, offset, length) -> (status, body)
Fetch = Callable[[str, str, str, int, int], tuple[int, str | None]]


def _text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value)


def _records(fetch: Fetch, series_id: str, start: str, end: str, offset: int, length: int) -> list | None:
    """The records of one page, or None if it failed."""
    try:
        status, body = fetch(series_id, start, end, offset, length)
        data = json.loads(body)["response"]["data"] if status == 200 else None
    except Exception:  # whatever goes wrong with a page must only discard its own series
        return None
    return data if isinstance(data, list) else None


def read_pages(fetch: Fetch, series_id: str, start: str, end: str, length: int) -> list[tuple]:
    """All rows of one request, or one row without ``pos`` if any of its pages failed."""
    rows: list[tuple] = []
    offset, previous = 0, None
    while True:
        data = _records(fetch, series_id, start, end, offset, length)
        if data is None or data and data == previous:
            return [(series_id, start, end, None, None, None, None)]
        if not data:
            return rows
        previous = data
        for pos, record in enumerate(data):
            record = record if isinstance(record, dict) else {}
            rows.append((series_id, start, end, offset, pos, _text(record.get("period")), _text(record.get("value"))))
        offset += length


def read_requests(requests: DataFrame, fetch: Fetch, length: int | None = None) -> DataFrame:
    """Answer every row of ``requests`` (series_id, start, end, and length unless one is given for all)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                rows = read_pages(fetch, request["series_id"], request["start"], request["end"], length or request["length"])
                types = [pa.string()] * 3 + [pa.int32()] * 2 + [pa.string()] * 2
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                if rows:
                    yield pa.RecordBatch.from_arrays(columns, NAMES)

    columns = ["series_id", "start", "end"] + ([] if length else ["length"])
    # A small table of requests can mean many downloads. With a number of partitions Spark doesn't merge them again.
    tasks = 2 * requests.sparkSession.sparkContext.defaultParallelism
    return requests.select(*columns).repartition(tasks, "series_id", "start").mapInArrow(run, SCHEMA)


class SliceRequest(InputPartition):
    def __init__(self, series_id: str, start: str, end: str, length: int):
        super().__init__(json.dumps([series_id, start, end, length]))
        self.series_id, self.start, self.end, self.length = series_id, start, end, length


class PagedSeriesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.series: set[str] | None = None
        self.first, self.last = "", "9999-12-31"

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Narrow the requests to the series and periods asked for; Spark still applies all filters to the answers."""
        for asked in filters:
            column, value = asked.attribute if hasattr(asked, "attribute") else None, getattr(asked, "value", None)
            if column == ("series_id",) and isinstance(asked, EqualTo | In):
                series = {value} if isinstance(asked, EqualTo) else set(value)
                self.series = series if self.series is None else self.series & series
            elif column == ("period",) and re.fullmatch(r"\d{4}-\d\d-\d\d", str(value)):
                if isinstance(asked, EqualTo | GreaterThan | GreaterThanOrEqual):
                    self.first = max(self.first, value)
                if isinstance(asked, EqualTo | LessThan | LessThanOrEqual):
                    self.last = min(self.last, value)
        return filters

    def partitions(self) -> list[InputPartition]:
        slices = []
        for r in json.loads(self.options["requests"]):
            start, end = max(r["start"], self.first), min(r["end"], self.last)
            if start <= end and (self.series is None or r["series_id"] in self.series):
                slices.append(SliceRequest(r["series_id"], start, end, int(r.get("length", 5000))))
        return slices

    def read(self, partition: SliceRequest | None) -> Iterator[tuple]:
        if partition is None:  # no slices were requested
            return iter(())
        module, attr = self.options["fetcher"].split(":")
        fetch = getattr(importlib.import_module(module), attr)
        return iter(read_pages(fetch, partition.series_id, partition.start, partition.end, partition.length))


class PagedSeriesSource(DataSource):
    """``spark.read.format("paged_series").option("requests", ...).option("fetcher", ...).load()``.

    ``requests`` is a JSON list of objects with series_id, start, end and length.
    ``fetcher`` names a ``Fetch`` function as ``module:attribute``, importable on the executors.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_series"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedSeriesReader(self.options)


class RecordedPages:
    """Fetch function that answers from a Parquet table of recorded responses.

    A page never recorded answers 404, so a recording that stops early discards its request.
    """

    def __init__(self, table: str):
        self.table = table

    def __call__(self, series_id: str, start: str, end: str, offset: int, length: int) -> tuple[int, str | None]:
        import pyarrow.parquet as pq

        from fuelstar.sources.named_files import open_folder

        files, path = open_folder(self.table)
        asked = {"series_id": series_id, "start_period": start, "end_period": end, "page_offset": offset, "page_length": length}
        filters = [(column, "=", value) for column, value in asked.items()]
        pages = pq.read_table(path, filesystem=files, columns=[*asked, "status", "body"], filters=filters).to_pylist()
        return (int(pages[0]["status"]), pages[0]["body"]) if pages else (404, None)
