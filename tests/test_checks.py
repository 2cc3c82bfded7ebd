"""Results with any number of zones: sound ones pass, and each broken rule is reported for the rows that break it."""

import math
import random

import pytest

from tessera.operators import checks
from tessera.operators.raster import EPOCHS

RESULT = "zone_set string, zone_id string, zone_pos long, amount double"


def sound(rng):
    """Rows of a sound result over some made-up zone sets; ids recur in every set."""
    ids = rng.sample(range(1000), rng.randint(2, 40))
    return [(f"set{s}", f"{i:x} ", pos, rng.choice([None, 0.0, -1.5, rng.random() * 1e9])) for s in range(rng.randint(1, 3)) for pos, i in enumerate(ids)]


def leave_out(rows, k):
    return rows[:k] + rows[k + 1:], {("missing_id", *rows[k][:2])}


def add_stranger(rows, k):
    zone_set, zone_id, *rest = rows[k]
    return [*rows, (zone_set, zone_id.strip(), *rest)], {("unknown_id", zone_set, zone_id.strip())}


def repeat(rows, k):
    return [*rows, rows[k]], {("duplicate_id", *rows[k][:2])}


def swap(rows, k):
    mates = [j for j, row in enumerate(rows) if row[0] == rows[k][0] and j != k]
    other, changed = mates[0], list(rows)
    for a, b in ((k, other), (other, k)):
        changed[a] = (*rows[a][:2], rows[b][2], rows[a][3])
    return changed, {("out_of_order", *rows[j][:2]) for j in (k, other)}


def overflow(rows, k):
    return [*rows[:k], (*rows[k][:3], -math.inf), *rows[k + 1:]], {("infinite_value", *rows[k][:2])}


@pytest.mark.parametrize("damage", [None, leave_out, add_stranger, repeat, swap, overflow])
def test_each_broken_rule_is_reported(spark, damage):
    rng = random.Random(str(damage and damage.__name__))
    rows = sound(rng)
    zones = spark.createDataFrame(rows, RESULT).drop("amount")
    changed, want = damage(rows, rng.randrange(len(rows))) if damage else (rows, set())
    found = checks.check_result_shape(spark.createDataFrame(changed, RESULT), zones, "amount", ["zone_set"])
    assert {(r.problem, r.zone_set, r.zone_id) for r in found.collect()} == want
    if want:
        with pytest.raises(ValueError, match=next(iter(want))[0]):
            checks.strict(found)
    else:
        checks.strict(found)


def test_columns_and_types(spark):
    zones = spark.createDataFrame(sound(random.Random(1)), RESULT)
    assert [r.problem for r in checks.check_result_shape(zones.drop("amount"), zones, "amount").collect()] == ["bad_column"]
    numbered = zones.withColumn("zone_id", zones.zone_pos)
    assert [r.problem for r in checks.check_result_ids(numbered, zones).collect()] == ["bad_id_type"]
    flags = zones.withColumn("amount", zones.zone_pos > 0)
    assert [r.problem for r in checks.check_epochs(flags, "amount").collect()] == ["bad_type"]


def test_epochs(spark):
    values = [None, *(y + d for y in range(1970, 2036) for d in (0.0, 0.25)), math.inf]
    frame = spark.createDataFrame([(str(v), v) for v in values], "zone_id string, year double")
    assert {r.zone_id for r in checks.check_epochs(frame, "year").collect()} == {str(v) for v in values if v is not None and v not in EPOCHS}
