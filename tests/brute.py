"""Plain-Python statements of the parsing rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import json
import re
from fractions import Fraction

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def parse_iso(text):
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def round6(value: Fraction) -> Fraction:
    """Half up (away from zero) to 6 places."""
    scaled = abs(value) * 10**6
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return Fraction(whole if value >= 0 else -whole, 10**6)


def judge_extract(body: str):
    """(reason or None, [(date, Fraction)]) for one landed file."""
    try:
        objs = json.loads(body)
        raw = json.loads(body, parse_float=lambda s: ("num", s), parse_int=lambda s: ("num", s))
    except ValueError:
        return "invalid_json", []
    if not isinstance(objs, list) or any(not isinstance(o, dict) for o in objs):
        return "invalid_json", []
    if any("period" not in o for o in objs):
        return "missing_key", []
    pairs = [(o, r) for o, r in zip(objs, raw) if o["period"] not in (None, "")]
    if any("value" not in o for o, _ in pairs):
        return "missing_key", []
    kept = []
    for o, r in pairs:
        v, rv = o["value"], r["value"]
        if v is None or v == "" or (isinstance(rv, tuple) and Fraction(rv[1]) == 0):
            continue
        kept.append((o, rv))
    dates = []
    for o, _ in kept:
        p = o["period"]
        d = parse_iso(p) if isinstance(p, str) else None
        if d is None:
            return "bad_date", []
        dates.append(d)
    values = []
    for _, rv in kept:
        if isinstance(rv, tuple):
            val = Fraction(rv[1])
        elif isinstance(rv, str) and DECIMAL.match(rv):
            val = Fraction(rv)
        else:
            return "bad_value", []
        if abs(val) >= 10**12:
            return "bad_value", []
        values.append(round6(val))
    if len(set(dates)) < len(dates):
        return "duplicate_period", []
    return None, list(zip(dates, values))


def clean_lines(body: str) -> list[str]:
    return [re.sub(r"[ \t]+$", "", line.replace("\x0c", "")) for line in re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", body))]


def strip(s: str) -> str:
    return re.sub(r"^\s+|\s+$", "", s)


def report_date(lines):
    for line in lines:
        if strip(line).startswith("LAST DATE"):
            text = re.sub(r" {2,}", " ", strip(line[-12:]))
            m = re.fullmatch(r"([A-Za-z]{3}) (\d{1,2}), (\d{4})", text)
            if not m or m.group(1).upper() not in MONTHS:
                return "bad_date", None
            try:
                return None, dt.date(int(m.group(3)), MONTHS.index(m.group(1).upper()) + 1, int(m.group(2)))
            except ValueError:
                return "bad_date", None
    return "no_date", None


def section(lines):
    start = next((i for i, x in enumerate(lines) if strip(x).startswith("ALABAMA")), None)
    end = next((i for i, x in enumerate(lines) if strip(x) == "REGION"), None)
    if start is None or (end is not None and end < start):
        return []
    stop = len(lines) if end is None else end
    return [(i + 1, strip(lines[i][0:18]), strip(lines[i][18:23])) for i in range(start, stop)]


def half_even_2(num: Fraction) -> Fraction:
    scaled = num * 100
    q = scaled.numerator // scaled.denominator
    r = scaled - q
    if r > Fraction(1, 2) or (r == Fraction(1, 2) and q % 2 == 1):
        q += 1
    return Fraction(q, 100)


def judge_report(body: str | None, weights: dict[str, dict[str, int]]):
    """(reason, week_end, {region: (mean Fraction or None, members)}, section)."""
    lines = clean_lines(body or "")
    reason, day = report_date(lines)
    sec = section(lines)
    members = {m for per in weights.values() for m in per}
    regions = {}
    bad_value = any(label in members and not DECIMAL.match(text) for _, label, text in sec)
    for region, per in weights.items():
        s, w, n = Fraction(0), 0, 0
        for _, label, text in sec:
            if label in per:
                n += 1
                if DECIMAL.match(text):
                    s += Fraction(text) * per[label]
                w += per[label]
        regions[region] = (half_even_2(s / w) if w and not bad_value else None, n)
    if reason is None and bad_value:
        reason = "bad_value"
    if reason is None and any(m is not None and abs(m) >= 10000 for m, _ in regions.values()):
        reason = "overflow"
    week_end = day - dt.timedelta(days=1) if day else None
    return reason, week_end, regions, sec
