"""Downloading a table of URLs inside the tasks, politely and despite failures.

All URLs of a host go to one task, which keeps a pause between any two requests
to that host; different hosts are asked in parallel. A URL that fails is asked
again a few times and then given up, without holding up the others.

How a URL is asked is up to the caller: ``fetch(url)`` returns ``(status, body)``
with the body as text, bytes or None, and may raise.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Fetch = Callable[[str], tuple[int, str | bytes | None]]

FETCHED = "url string, attempts int, status int, error string, body binary"
# Bodies are handed on when about so many bytes, or so many rows, have come together.
BATCH_BYTES, BATCH_ROWS = 8 << 20, 500


class PoliteFetcher:
    """Asks URLs one after another, each up to ``attempts`` times, with ``pause`` seconds between requests to a host."""

    def __init__(self, fetch: Fetch, pause: float, attempts: int, clock=time.monotonic, sleep=time.sleep):
        self.fetch, self.pause, self.attempts = fetch, pause, attempts
        self.clock, self.sleep = clock, sleep
        self.last: dict[str, float] = {}

    def _wait(self, host: str) -> None:
        if host in self.last:
            left = self.last[host] + self.pause - self.clock()
            if left > 0:
                self.sleep(left)
        self.last[host] = self.clock()

    def ask(self, host: str, url: str) -> tuple[int, int | None, str | None, bytes | None]:
        """(attempts, last status, last error, body); the body is null unless the last status is 200."""
        status = error = None
        for attempt in range(1, self.attempts + 1):
            self._wait(host)
            try:
                status, body = self.fetch(url)
                error = None
            except Exception as failure:  # whatever a download can fail with must not stop the others
                status, body, error = None, None, f"{type(failure).__name__}: {failure}"
            if status == 200:
                return attempt, status, None, body.encode() if isinstance(body, str) else body
        return self.attempts, status, error, None


def fetch_urls(urls: DataFrame, fetch: Fetch, pause: float = 1.0, attempts: int = 3) -> DataFrame:
    """Ask every distinct URL of ``urls`` (url) until it answers 200, at most ``attempts`` times.

    Returns one row per URL: url, attempts, status (of the last answer; null if
    there was none), error and body. Null URLs are ignored. Write the result before
    using it twice: each evaluation asks again, as does a task that is repeated
    after its executor was lost.
    """
    host = F.coalesce(F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    asked = urls.select("url").where(F.col("url").isNotNull()).distinct().withColumn("host", F.lower(host))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetcher, rows, held = PoliteFetcher(fetch, pause, attempts), [], 0
        schema = pa.schema([
            ("url", pa.string()), ("attempts", pa.int32()), ("status", pa.int32()), ("error", pa.string()), ("body", pa.binary())
        ])
        pack = lambda: pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
        for batch in batches:
            for url, host in zip(batch.column("url").to_pylist(), batch.column("host").to_pylist()):
                rows.append((url, *fetcher.ask(host, url)))
                held += len(rows[-1][-1] or b"")
                if held >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield pack()
                    rows, held = [], 0
        if rows:
            yield pack()

    # Within a task the hosts take turns, so that one can be asked while another's pause lasts.
    return asked.repartition("host").sortWithinPartitions(F.xxhash64("url")).mapInArrow(run, FETCHED)
