"""Operators against plain versions: chunked scans against whole-group
windows, latest-record aggregation against a row_number window."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import same_rows
from skytrack.operators.fill import fill_forward
from skytrack.operators.latest import latest_by
from skytrack.operators.scan import max_before


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    out = []
    for seq in range(400):
        group = rng.choice([1, 1, 1, 2, 3])  # group 1 holds most rows
        a = rng.choice([None, None, rng.randrange(100)])
        b = None if rng.random() < 0.7 else (rng.randrange(5), f"v{rng.randrange(9)}")
        out.append((group, seq * 3 + rng.randrange(3), a, b))
    return out


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "g int, o long, a int, b struct<x: int, y: string>")


@pytest.mark.parametrize("chunk", [1, 4, 37, 10_000])
def test_fill_forward_equals_window(frame, chunk):
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    expected = frame.select("g", "o", F.last("a", True).over(w).alias("a"), F.last("b", True).over(w).alias("b"))
    got = fill_forward(frame, "g", "o", ["a", "b"], chunk=chunk)
    assert got.columns == frame.columns
    assert same_rows(got.collect(), expected.collect())


@pytest.mark.parametrize("chunk", [1, 5, 64, 10_000])
def test_max_before_equals_window(frame, chunk):
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    expected = frame.select("g", "o", "a", "b", F.max("a").over(w).alias("m"))
    got = max_before(frame, "g", "o", "a", "m", chunk=chunk)
    assert same_rows(got.collect(), expected.collect())


def test_latest_by_equals_row_number(spark, frame):
    w = Window.partitionBy("g", "a").orderBy(F.col("o").desc())
    expected = frame.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
    got = latest_by(frame, ["g", "a"], order=["o"])
    assert same_rows(got.collect(), expected.collect())
    narrow = latest_by(frame, ["g", "a"], order=["o"], columns=[])
    assert narrow.columns == ["g", "o", "a"]


def test_latest_by_aggregates_before_the_shuffle(frame):
    plan = latest_by(frame, ["g"], order=["o"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert plan.index("Exchange") < plan.index("partial_max")
