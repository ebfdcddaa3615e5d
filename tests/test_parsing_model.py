"""Randomised field strings (made up for the test) parsed by Spark and by
small Python models of the time and number rules."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from fleetlens.functions.numbers import strict_double, strict_int
from fleetlens.functions.timeparse import parse_gps_time

TIME_RULE = re.compile(r"([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)")
INT_RULE = re.compile(r"[+-]?[0-9]+")
DOUBLE_RULE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity")


def model_time(text):
    if text is None:
        return None
    m = TIME_RULE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    if not (0 <= h <= 23 and 0 <= mi <= 59 and 0 <= s <= 59):
        return None
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def random_time(rnd: random.Random) -> str:
    def part(lo, hi, pad):
        v = rnd.randint(lo, hi)
        text = str(v).zfill(pad) if rnd.random() < 0.7 else str(v)
        return ("0" * rnd.randint(1, 2) + text) if rnd.random() < 0.05 else text
    text = (f"{rnd.randint(1990, 2030)}-{part(0, 13, 2)}-{part(0, 32, 2)} "
            f"{part(0, 25, 2)}:{part(0, 61, 2)}:{part(0, 61, 2)}")
    roll = rnd.random()
    if roll < 0.05:
        text = text.replace(" ", "T")
    elif roll < 0.10:
        text += ".5"
    elif roll < 0.15:
        text = " " + text
    elif roll < 0.20:
        text = text[: rnd.randint(0, len(text))]
    return text


def test_time_rule_matches_model(spark):
    rnd = random.Random(7)
    texts = [random_time(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_gps_time(F.col("t"))).collect()]
    assert got == [model_time(t) for t in texts]


def model_int(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not INT_RULE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def model_double(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    return float(t) if DOUBLE_RULE.fullmatch(t) else None


def random_number(rnd: random.Random) -> str:
    alphabet = "0123456789+-.eE ,O"
    if rnd.random() < 0.1:
        return rnd.choice(["NaN", "Infinity", "-Infinity", "inf", "nan", "1d", "0x10", "", " 7 "])
    return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 8)))


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_number_rules_match_model(spark):
    rnd = random.Random(11)
    texts = [random_number(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(strict_int(F.col("t")).alias("i"), strict_double(F.col("t")).alias("d")).collect()
    for text, row in zip(texts, rows):
        assert _same(row.i, model_int(text)), text
        assert _same(row.d, model_double(text)), text
