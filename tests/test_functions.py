"""Tag splitting and number cleaning on made-up cells."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adlift.functions.numbers import clean_number
from adlift.functions import tags
from adlift.functions.text import unicode_trim

TAGS = [
    ("ABT / a / 10 / default", "ABT / a / 10", "default"),
    ("plain", None, "plain"),
    ("/active", "", "active"),
    ("a/b/", None, None),
    ("a/ ", "a", ""),
    ("x /\tdefault　", "x", "default"),
    ("ABT/x/50/default", "ABT/x/50", "default"),
    ("two\nlines/active", "two\nlines", "active"),
    ("", None, None),
]


def test_variant_tags(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TAGS], "debug string")
    got = df.select("debug", tags.test_key(F.col("debug")).alias("k"), tags.variant_label(F.col("debug")).alias("l")).collect()
    assert {r.debug: (r.k, r.l) for r in got} == {t: (k, lab) for t, k, lab in TAGS}


NUMBERS = [
    ("12,345", 12345.0), ("$1,234.50", 1234.5), ("2.5%", 2.5), ("-$3.50", -3.5), ("1 200", 1200.0),
    ("1 200", 1200.0), ("1.2K", 1.2), ("(5.00)", 0.0), ("€5", 0.0), ("0x10", 0.0), ("1e3", 1000.0),
    ("1e", 1.0), (".5", 0.5), ("5.", 5.0), ("1.234,56", 1.23456), ("N/A", 0.0), ("NaN", 0.0), ("", 0.0),
    (None, 0.0), ("﻿7", 7.0), ("+4", 4.0), ("Infinity", math.inf), ("-Infinity", -math.inf),
]


@pytest.mark.parametrize("cell,value", NUMBERS)
def test_clean_number(spark, cell, value):
    df = spark.createDataFrame([(cell,)], "c string")
    assert df.select(clean_number(F.col("c")).alias("v")).first().v == value


def test_unicode_trim_keeps_inner_spaces(spark):
    df = spark.createDataFrame([("\t a  b  ",), (None,)], "c string")
    assert [r.t for r in df.select(unicode_trim(F.col("c")).alias("t")).collect()] == ["a  b", None]
