import json
import time

from fuelstar.sources.fetching import PoliteFetcher, fetch_urls


class Web:
    """A made-up web: it logs when each URL is asked, and fails in ways that the URL names."""

    def __init__(self, log=None):
        self.log, self.asked = log, {}

    def __call__(self, url):
        self.asked[url] = self.asked.get(url, 0) + 1
        if self.log:
            with open(self.log, "a") as file:
                file.write(json.dumps([url, time.time()]) + "\n")
        if "broken" in url:
            raise OSError("no route")
        if "late" in url and self.asked[url] < 3:
            return 503, None
        return (404, None) if "missing" in url else (200, f"page {url}")


def test_one_row_per_url_whatever_fails(spark):
    urls = [f"http://{host}/{page}" for host in "ab" for page in ("x", "late", "missing", "broken")] + ["no host", None, "no host"]
    got = {r.url: r for r in fetch_urls(spark.createDataFrame([(u,) for u in urls], "url string"), Web(), 0).collect()}
    assert set(got) == set(urls) - {None}
    for url, r in got.items():
        if "missing" in url:
            assert (r.attempts, r.status, r.error, r.body) == (3, 404, None, None)
        elif "broken" in url:
            assert (r.attempts, r.status, r.error, r.body) == (3, None, "OSError: no route", None)
        else:
            assert (r.attempts, r.status, r.body) == (3 if "late" in url else 1, 200, f"page {url}".encode())


def test_no_host_is_asked_faster_than_allowed(spark, scratch):
    urls = spark.createDataFrame([(f"http://{'AbA'[i % 3]}.x/{i}",) for i in range(12)], "url string")
    log = f"{scratch}/requests"
    assert fetch_urls(urls, Web(log), pause=0.2, attempts=1).count() == 12
    times = {}
    for url, at in map(json.loads, open(log)):
        times.setdefault(url.split("/")[2].lower(), []).append(at)
    assert {host: len(asked) for host, asked in times.items()} == {"a.x": 8, "b.x": 4}
    for asked in times.values():
        assert min(b - a for a, b in zip(sorted(asked), sorted(asked)[1:])) > 0.19


def test_pauses_count_per_host():
    now, slept = [0.0], []
    fetcher = PoliteFetcher(Web(), 10, 3, clock=lambda: now[0], sleep=lambda s: (slept.append(s), now.__setitem__(0, now[0] + s)))
    fetcher.ask("a", "http://a/x")
    fetcher.ask("b", "http://b/x")
    now[0] += 4
    fetcher.ask("a", "http://a/missing")
    assert slept == [6, 10, 10]
