"""Parsers against a plain-Python statement of the same rules, on generated
strings (all made up by the test, many deliberately malformed)."""

import datetime as dt
import math
import random
import re

from zwatch.functions.parse import parse_decimal, parse_flag, parse_timestamp, parse_whole



def py_decimal(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_whole(s, bits):
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def py_timestamp(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def py_flag(s):
    return {"true": True, "false": False}.get(s.lower()) if s is not None else None


def numbers(rng, n):
    pieces = ["0", "7", "12", "3.5", ".25", "5.", "+", "-", " ", "\t", "e3", "NaN", "Infinity", "1,000", "x",
              "9" * 12, "9" * 400, "..", "1.2k", ""]
    out = [None]
    for _ in range(n):
        out.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 3))))
    return out


def times(rng, n):
    out = [None, "", "N/A", "2026-02-30 12:00:00", "2026-3-1 00:00:00", "2026-03-01T00:00:00", " 2026-03-01 00:00:00"]
    for _ in range(n):
        y, mo, d = rng.choice([2024, 2025, 2026]), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, se = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        out.append(f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{se:02d}")
    return out


def test_parsers_agree_with_plain_rules(spark):
    rng = random.Random(5)
    nums, stamps = numbers(rng, 3000), times(rng, 3000)
    flags = [None, "True", "false", "TRUE", "FaLsE", "yes", "", " true", "1"]
    rows = [(nums[i % len(nums)], stamps[i % len(stamps)], flags[i % len(flags)])
            for i in range(max(len(nums), len(stamps)))]
    df = spark.createDataFrame(rows, "n string, t string, f string")
    got = df.select(
        "n", "t", "f",
        parse_decimal("n").alias("d"), parse_whole("n", "int").alias("i"), parse_whole("n", "bigint").alias("l"),
        parse_timestamp("t").alias("ts"), parse_flag("f").alias("b"),
    ).collect()
    for r in got:
        assert r.d == py_decimal(r.n), (r.n, r.d)
        assert r.i == py_whole(r.n, 32) and r.l == py_whole(r.n, 64), (r.n, r.i, r.l)
        assert r.ts == py_timestamp(r.t), (r.t, r.ts)
        assert r.b == py_flag(r.f), (r.f, r.b)
    assert any(r.ts is not None for r in got) and any(r.d is not None for r in got)
