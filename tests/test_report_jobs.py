"""Report-derived jobs checked against plain Python over whole test tables."""

from collections import defaultdict
from fractions import Fraction

import pytest

from fuelstar.operators.weighting import load_weights
from tests import brute
from tests.conftest import data_dir


def frac(v):
    return None if v is None else Fraction(str(v))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark):
    folder = data_dir(request.param)
    w = load_weights(spark.read.parquet(f"{folder}/area_weights.parquet"))
    per_region = defaultdict(dict)
    for region, member, weight in w.rows:
        per_region[region][member] = weight
    rows = {}
    for r in spark.read.parquet(f"{folder}/report_files.parquet").where("status = 200").collect():
        rows[(r.url, r.fetched_at)] = (r, *brute.judge_report(r.body, per_region))
    return folder, w, per_region, rows


def test_stream_report_load_whole_table(spark, world):
    from fuelstar.streaming import jobs as streams

    folder, _, _, rows = world
    ledger = {(r.source, r.path) for r in spark.read.parquet(f"{folder}/file_ledger.parquet").collect()}
    seeded = {r.region_code: r.region_key for r in spark.read.parquet(f"{folder}/region_seed.parquet").collect()}
    series_of = defaultdict(list)
    for c in spark.read.parquet(f"{folder}/series_catalog.parquet").collect():
        if c.source in ("heating", "cooling") and c.region_code in seeded:
            series_of[(c.source, c.region_code)].append(c.series_id)
    best = {}
    for (url, fetched), (r, reason, week_end, regions, _) in rows.items():
        if (r.product, url) in ledger or reason is not None:
            continue
        for region, (mean, _) in regions.items():
            if mean is None:
                continue
            for sid in series_of.get((r.product, region), []):
                key = (sid, week_end)
                if key not in best or (fetched, url) > best[key][0]:
                    best[key] = ((fetched, url), mean, seeded[region])
    store = {(o.series_id, o.period): (o.region_key, frac(o.value))
             for o in spark.read.parquet(f"{folder}/observations.parquet").collect()}
    for key, (_, mean, region_key) in best.items():
        whole = int(abs(mean) + Fraction(1, 2)) * (1 if mean >= 0 else -1)
        old = store.get(key)
        store[key] = (old[0] if old else region_key, Fraction(whole))
    got = {(x.series_id, x.period): (x.region_key, frac(x.value)) for x in streams.stream_load_reports(spark, folder).collect()}
    assert got == store
