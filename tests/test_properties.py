"""Column functions against plain-Python brute force on thousands of seeded random cases.

Each property evaluates all its cases in one Spark job and compares row by row. The inputs are
made up for the tests.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from caretrail.functions import ages, times
from caretrail.functions.json import parse_exact
from caretrail.functions.numbers import rounded_mean

UTC = dt.timezone.utc


def test_rounded_mean_matches_decimal_half_up(spark):
    rng = random.Random(7)
    cases = [(rng.randint(-10**7, 10**7), rng.randint(1, 2000)) for _ in range(4000)]
    cases += [(rng.randint(-10**13, 10**13), rng.randint(1, 10**12)) for _ in range(2000)]
    cases += [(10_000, 2_000_001), (201, 200), (-201, 200), (1, 8), (-3, 8), (0, 5)]
    got = spark.createDataFrame(cases, "s long, n long").select(
        "s", "n", rounded_mean(F.col("s"), F.col("n")).alias("m")
    ).collect()
    for row in got:
        expected = float((Decimal(row["s"]) / Decimal(row["n"])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert row["m"] == expected, (row["s"], row["n"], row["m"], expected)


def _completed_years(born: dt.date, on: dt.date) -> int:
    last_day = calendar.monthrange(on.year, born.month)[1]
    birthday = dt.date(on.year, born.month, min(born.day, last_day))
    return on.year - born.year - (1 if on < birthday else 0)


def test_completed_years_match_calendar_arithmetic(spark):
    rng = random.Random(11)
    start = dt.date(1900, 1, 1).toordinal()
    cases = []
    for _ in range(4000):
        born = dt.date.fromordinal(rng.randint(start, dt.date(2025, 12, 31).toordinal()))
        on = dt.date.fromordinal(rng.randint(born.toordinal(), dt.date(2030, 12, 31).toordinal()))
        cases.append((born.isoformat(), on))
    cases += [("2004-02-29", dt.date(2022, 2, 28)), ("2004-02-29", dt.date(2024, 2, 28)),
              ("2007-12-31", dt.date(2025, 6, 1)), ("2000-06-01", dt.date(2025, 6, 1))]
    got = spark.createDataFrame(cases, "b string, on date").select(
        "b", "on", ages.completed_years(ages.birth_date(F.col("b")), F.col("on")).alias("age")
    ).collect()
    for row in got:
        assert row["age"] == _completed_years(dt.date.fromisoformat(row["b"]), row["on"]), row


def _random_time_text(rng: random.Random) -> str:
    moment = dt.datetime(1985, 1, 1) + dt.timedelta(seconds=rng.randint(0, 41 * 365 * 86400))
    kind = rng.random()
    if kind < 0.1:
        return moment.date().isoformat()
    text = moment.strftime("%Y-%m-%dT%H:%M:%S")
    if rng.random() < 0.2:
        text += ".%03d" % rng.randint(0, 999)
    offset = rng.choice(["Z", "+00:00", "-05:00", "-04:00", "-08:00", "-07:00", "+01:00", "+02:00", "+05:30", ""])
    return text + offset


def test_instants_and_wall_clocks_match_python(spark):
    rng = random.Random(3)
    texts = [_random_time_text(rng) for _ in range(4000)] + ["1980", "2021-13-01T00:00:00Z", "31/01/2021", "x"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", F.unix_micros(times.instant(F.col("t"))).alias("instant"), times.wall_micros(F.col("t")).alias("wall"),
    ).collect()
    for row in got:
        text = row["t"]
        try:
            parsed = dt.datetime.fromisoformat(text) if "-" in text[:5] and len(text) >= 10 else None
        except ValueError:
            parsed = None
        if parsed is None:
            assert row["instant"] is None and row["wall"] is None, row
            continue
        wall = parsed.replace(tzinfo=None)
        instant = parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
        epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
        assert row["instant"] == (instant - epoch) // dt.timedelta(microseconds=1), row
        assert row["wall"] == (wall.replace(tzinfo=UTC) - epoch) // dt.timedelta(microseconds=1), row


def test_instants_match_their_pattern_once(spark):
    texts = {"2024-01-01T00:00:00Z": 0, "2024-01-01T01:00:00+01:00": 0, "2024-01-01T00:00:00": 0, "2024-01-01": 0, "2024-01-01T00:00:00Z\n": 0, "2024-01-01Z": None, "Z": None, "": None, None: None}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", (F.unix_micros(times.instant(F.col("t"))) - 1_704_067_200_000_000).alias("micros"))
    assert {r.t: r.micros for r in found.collect()} == texts
    assert found._jdf.queryExecution().optimizedPlan().toString().count(times.ISO_DATE_TIME) == 1


def test_stay_hours_match_python(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(3000):
        start = _random_time_text(rng)
        end = _random_time_text(rng)
        if len(start) > 10 and len(end) > 10:
            pairs.append((start, end))
    got = spark.createDataFrame(pairs, "s string, e string").select(
        "s", "e",
        times.whole_hours_elapsed(times.instant(F.col("s")), times.instant(F.col("e"))).alias("elapsed"),
        times.hour_boundaries_crossed(F.col("s"), F.col("e")).alias("crossed"),
    ).collect()
    for row in got:
        s, e = dt.datetime.fromisoformat(row["s"]), dt.datetime.fromisoformat(row["e"])
        s_i = s if s.tzinfo else s.replace(tzinfo=UTC)
        e_i = e if e.tzinfo else e.replace(tzinfo=UTC)
        seconds = (e_i - s_i).total_seconds()
        elapsed = int(seconds / 3600)  # toward zero
        hour = dt.timedelta(hours=1)
        s_w, e_w = s.replace(tzinfo=None), e.replace(tzinfo=None)
        crossed = (e_w - dt.datetime(1970, 1, 1)) // hour - (s_w - dt.datetime(1970, 1, 1)) // hour
        assert (row["elapsed"], row["crossed"]) == (elapsed, crossed), row


def _random_json(rng: random.Random, depth: int = 0):
    kind = rng.randint(0, 6 if depth < 3 else 3)
    if kind == 0:
        return rng.randint(-10**6, 10**6)
    if kind == 1:
        return rng.choice(["", "a b", 'quote " inside', "ünï", "line\nbreak", "]", "}"])
    if kind == 2:
        return rng.choice([True, False, None])
    if kind == 3:
        return round(rng.uniform(-1e3, 1e3), 3)
    if kind in (4, 5):
        return {f"k{i}": _random_json(rng, depth + 1) for i in range(rng.randint(0, 4))}
    return [_random_json(rng, depth + 1) for _ in range(rng.randint(0, 4))]


def _python_valid(text: str) -> bool:
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def test_exact_json_validity_matches_python(spark):
    rng = random.Random(13)
    texts = []
    for _ in range(3000):
        text = json.dumps(_random_json(rng), ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 2]))
        change = rng.random()
        if change < 0.25:
            text = text[: rng.randint(0, len(text))]
        elif change < 0.4:
            text = text + rng.choice([" x", "}", "]", ",0", " {}", "\n", "  ", "],[1"])
        elif change < 0.5:
            text = rng.choice([" ", "\n", "\t"]) + text + rng.choice([" ", "\n", ""])
        texts.append(text)
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_exact(F.col("t")).isNotNull().alias("valid")
    ).collect()
    mismatches = [row["t"] for row in got if row["valid"] != _python_valid(row["t"])]
    assert mismatches == []
