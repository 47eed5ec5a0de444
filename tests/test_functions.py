"""Column expressions against plain-Python statements of the same rules, over
generated text (valid, invalid and borderline values)."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from spreadledger.functions import best_ask, best_bid, placed_day, utc_slot

PLACEABLE = re.compile(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:\d{2})?)?")
PLAIN = re.compile(r"-?\d+(\.\d+)?")


def python_day(text):
    if text is None or not PLACEABLE.fullmatch(text) or text.startswith("0000"):
        return None
    try:
        dt.datetime.strptime(text[:10] + " " + text[11:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return dt.date.fromisoformat(text[:10])


def generated_timestamps(n: int, seed: int = 7) -> list[str | None]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        y = rng.choice([1999, 2020, 2023, 2024, 0])
        if rng.random() < 0.5:
            mo, d = rng.randint(1, 12), rng.randint(1, 28)
            h, mi, s = rng.randint(0, 23), rng.randint(0, 59), rng.randint(0, 59)
        else:
            mo, d = rng.randint(0, 13), rng.randint(0, 32)
            h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        sep = rng.choice([" ", "T", "_"])
        frac = rng.choice(["", ".402", ".", ".123456"])
        zone = rng.choice(["", "Z", "+00", "-06:00", "+05:30", "+0530", " UTC", "z"])
        text = f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}"
        out.append(rng.choice([text, text, text, text[:-1], " " + text, None, "", "N/A"]))
    return out


def test_placed_day_matches_the_rule(spark):
    texts = generated_timestamps(600)
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, event_timestamp string")
    got = {r.i: r.d for r in frame.select("i", placed_day("event_timestamp").alias("d")).collect()}
    want = {i: python_day(t) for i, t in enumerate(texts)}
    assert got == want
    assert sum(v is not None for v in want.values()) > 50


def test_best_prices_match_the_rule(spark):
    rng = random.Random(11)
    pool = ["9.5", "10.5", "100", "0.00001", "60000000", "-1", "1,234.50", "NaN", "", "-", None, "1e5", "+3", "007", "5.", ".5"]
    rows = []
    for i in range(300):
        bids = [{"book": "b", "price": rng.choice(pool), "amount": "1"} for _ in range(rng.randint(0, 6))]
        asks = [{"book": "b", "price": rng.choice(pool), "amount": "1"} for _ in range(rng.randint(0, 6))]
        rows.append((i, bids, asks))
    frame = spark.createDataFrame(rows, "i int, bids array<struct<book:string,price:string,amount:string>>, asks array<struct<book:string,price:string,amount:string>>")
    got = {r.i: (r.bid, r.ask) for r in frame.select("i", best_bid("bids").alias("bid"), best_ask("asks").alias("ask")).collect()}

    def usable(levels):
        return [float(x["price"]) for x in levels if x["price"] is not None and PLAIN.fullmatch(x["price"])]

    for i, bids, asks in rows:
        b, a = usable(bids), usable(asks)
        assert got[i] == (max(b) if b else None, min(a) if a else None)


def test_slots_cover_every_ten_minutes_of_a_day(spark):
    start = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    stamps = [start + dt.timedelta(seconds=37 * k) for k in range(0, 86400 // 37 + 1)]
    frame = spark.createDataFrame([(t,) for t in stamps], "ts timestamp")
    got = [r.s for r in frame.select(utc_slot("ts").alias("s")).collect()]
    want = [f"{t.hour:02d}{t.minute // 10 * 10:02d}" for t in stamps]
    assert got == want and len(set(got)) == 144
    shifted = frame.select(utc_slot(F.col("ts")).alias("s"))
    assert shifted.count() == len(stamps)
