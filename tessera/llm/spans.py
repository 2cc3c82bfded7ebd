"""Places of regular-expression matches in a text, as DataFrame expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, with `value` worked out once however often `body` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place in the array `values`, all values up to there put together by `combine`.

    Each step puts together twice as many as the one before, so time grows with n log n.
    """
    size = F.size(values)
    steps = F.when(size > 1, F.sequence(F.lit(0), F.ceil(F.log2(size)).cast("int") - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, values, lambda now, k: bind(F.call_function("shiftleft", F.lit(1), k), lambda back: F.transform(
        now, lambda v, i: F.when(i >= back, combine(F.get(now, i - back), v)).otherwise(v))))


def below(rising: Column, limit: Column) -> Column:
    """How many values of the ascending array `rising` are less than `limit`, by halving."""
    steps = F.transform(F.sequence(F.lit(30), F.lit(0)), lambda k: F.call_function("shiftleft", F.lit(1), k))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (step <= F.size(rising) - at) & (F.get(rising, at + step - 1) < limit), at + step).otherwise(at))


def places(text: Column, pattern: Column, measure=F.length) -> Column:
    """array<struct<start, end>> of the leftmost non-overlapping matches of `pattern` in `text`.

    start and end add up what `measure` gives for the matches and the texts between them: by
    default code points, end exclusive. The pattern must not match the empty string.
    """
    return bind(_parts(text, pattern), lambda p: _placed(p["found"], p["gaps"], measure))


def _parts(text: Column, pattern: Column) -> Column:
    """The matches as `found` and the texts between them as `gaps`."""
    return F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))


def _placed(found: Column, gaps: Column, measure=F.length) -> Column:
    """`places` from the matches and the texts between them."""
    sizes = F.transform(found, lambda m, i: F.struct(measure(m).alias("own"), measure(F.get(gaps, i)).alias("gap")))
    return bind(sizes, lambda all_: bind(running(F.transform(all_, lambda p: p["own"] + p["gap"]), lambda a, b: a + b), lambda ends: F.transform(
        ends, lambda end, i: F.struct((end - F.get(all_, i)["own"]).alias("start"), end.alias("end")))))


def matches(text: Column, pattern: Column) -> Column:
    """array<struct<start, end, match, before, after>>: `places` with the texts of the matches.

    `before` and `after` are the texts between a match and its neighbours.
    """
    return bind(_parts(text, pattern), lambda p: bind(_placed(p["found"], p["gaps"]), lambda at: F.transform(p["found"], lambda m, i: F.struct(
        F.get(at, i)["start"].alias("start"), F.get(at, i)["end"].alias("end"), m.alias("match"),
        F.get(p["gaps"], i).alias("before"), F.get(p["gaps"], i + 1).alias("after")))))
