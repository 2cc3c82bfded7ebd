"""Running values, places and overlaps of matches against plain loops, and their time on long lists."""

import random
import time
from itertools import accumulate

from pyspark.sql import functions as F

from tessera.llm.licenses import unsuppressed
from tessera.llm.personal_data import apart
from tessera.llm.spans import below, places, running


def test_running_and_below(spark):
    rng = random.Random(1)
    lists = [[rng.randint(-9, 9) for _ in range(n)] for n in (0, 1, 2, 3, 4, 5, 8, 9, 33)]
    df = spark.createDataFrame([(v, sorted(v)) for v in lists], "v array<int>, s array<int>")
    rows = df.select("v", running(F.col("v"), lambda a, b: a + b).alias("sum"), running(F.col("v"), F.greatest).alias("top"),
                     below(F.col("s"), F.lit(2)).alias("below")).collect()
    for v, total, top, less in rows:
        assert (total, top, less) == (list(accumulate(v)), list(accumulate(v, max)), sum(x < 2 for x in v))


def test_detections_within_others_are_suppressed(spark):
    rng = random.Random(2)
    lists = [[(a := rng.randint(0, 12), a + rng.randint(1, 6), rng.choice("xyz"), rng.randint(1, 6)) for _ in range(n)] for n in [0, 1, 2, 3, 8, 20] * 8]
    df = spark.createDataFrame([(v,) for v in lists], "v array<struct<start:int,end:int,label:string,priority:int>>")

    def covers(a, b):
        return (a[0] <= b[0] and a[1] >= b[1] and a[3] >= b[3]
                and (a[1] - a[0] > b[1] - b[0] or a[3] > b[3] or a[2] < b[2]))

    for v, kept in df.select("v", unsuppressed(F.col("v"))).collect():
        assert sorted(map(tuple, kept)) == sorted({tuple(b) for b in v if not any(covers(a, b) for a in v)})


def test_spans_apart_from_others(spark):
    rng = random.Random(3)
    some = lambda n: [(a := rng.randint(0, 60), a + rng.randint(1, 8)) for _ in range(n)]
    df = spark.createDataFrame([(some(rng.randint(0, 12)), some(rng.randint(0, 6))) for _ in range(60)],
                               "a array<struct<start:int,end:int>>, b array<struct<start:int,end:int>>")
    for a, b, free in df.select("a", "b", apart(F.col("a"), F.col("b"))).collect():
        assert free == [x for x in a if not any(y.start < x.end and x.start < y.end for y in b)]


def test_time_grows_with_the_number_of_matches(spark):
    def seconds(n):
        text = spark.range(1, 2).select(F.repeat(F.lit("ab cd "), (F.col("id") * n).cast("int")).alias("text"))
        began = time.monotonic()
        assert text.select(F.element_at(places(F.col("text"), F.lit("ab")), -1)["start"]).first()[0] == 6 * (n - 1)
        return time.monotonic() - began

    seconds(1000)
    # Time that grew with the square of the matches would be sixteen times as long, hours at a million.
    assert seconds(400_000) < 10 * seconds(100_000) + 5
