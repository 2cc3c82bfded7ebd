"""Mixing of sources to target weights by entropy balancing.

Every document gets a rate, the number of copies to take of it. Among all rates with which each
source yields its target of words, those closest to 1 in relative entropy are exponentially
tilted: exp(tilt * size), with one tilt for each source. The tilts solve a convex dual problem,
here by Newton steps on sums over the documents. Rates stay below the largest number of copies
allowed, and rounding them hands out the last copies so that each source meets its target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import SPACES, settle, text_or_empty

#: Resolution of the order in which a source's documents get a further copy: two levels of bins.
BINS = 4096


def word_count(text: Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(SPACES.replace("[", "[^", 1) + "+")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """`target` for each row of `sizes` (source, source_size).

    Sources in code point order, null last, take the `weights` in turn and share the sum of all
    sizes. None gets more than `most` times its own size; the excess goes to the others by weight
    until none is above. Where all are, the targets add up to less than the sizes.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("_w", weight).withColumn("_top", F.col("source_size") * F.lit(float(most)))
    full = Window.orderBy(F.col("_top") / F.col("_w"), F.col("source").isNull(), "source")
    before, every = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("_top").over(before), F.lit(0.0)))
             / (F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))))
    rows = rows.withColumn("_level", level).withColumn("_at", F.when(F.col("_level") * F.col("_w") <= F.col("_top"), F.col("_level")))
    # Sources are filled in the order in which they reach their top; the first that does not sets the level.
    shared = F.first("_at", ignorenulls=True).over(full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.withColumn("target", F.least("_top", F.coalesce(shared * F.col("_w"), F.col("_top")))).select("source", "source_size", "target")


def rate(size: Column, tilt: Column, most: float) -> Column:
    """Copies to take of a document on average; `tilt` null means as many as allowed."""
    grown = F.exp(F.least(size * tilt, F.lit(math.log(most) + 1)))
    return F.when(tilt.isNull(), F.lit(float(most))).otherwise(F.least(grown, F.lit(float(most))))


def solve_tilts(sizes: DataFrame, targets: DataFrame, most: float, steps: int = 60, tolerance: float = 1e-9) -> DataFrame:
    """`targets` plus `tilt`, so that the expected words of each source equal its target.

    `sizes` (source, size, n) counts the documents of a size. Each Newton step is one aggregation
    over it for all sources; a step that leaves the interval known to hold the tilt is replaced
    by its middle. Tilts are rounded to 12 digits, so the order of summation does not show.
    """
    least = math.log(most)
    now = (targets.withColumn("tilt", F.lit(0.0)).withColumn("low", F.lit(None).cast("double"))
           .withColumn("high", F.lit(least)).withColumn("off", F.lit(1.0)))
    free = (F.col("target") > 0) & (F.col("target") < most * F.col("source_size"))
    now = settle(now.where(free), "tilts")
    for _ in range(steps):
        r = rate(F.col("size"), F.col("tilt"), most)
        words = F.col("n") * F.col("size") * r
        slope = F.when(r < most, words * F.col("size")).otherwise(0.0)
        sums = (sizes.join(F.broadcast(now.select("source", "tilt")), sizes["source"].eqNullSafe(now["source"]))
                .groupBy(sizes["source"]).agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")))
        at = now.join(sums, now["source"].eqNullSafe(sums["source"])).drop(sums["source"])
        short = F.col("words") < F.col("target")
        low, high = F.when(short, F.col("tilt")).otherwise(F.col("low")), F.when(short, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + F.try_divide(F.col("target") - F.col("words"), F.col("slope"))
        middle = F.coalesce((low + high) / 2, high * 2 - F.lit(1e-6))
        inside = (newton > F.coalesce(low, F.lit(-math.inf))) & (newton < high)
        off = F.abs(F.col("words") / F.col("target") - 1)
        done = off <= tolerance
        now = settle(at.select("source", "source_size", "target",
                               F.when(done, F.col("tilt")).when(inside, newton).otherwise(middle).alias("tilt"),
                               low.alias("low"), high.alias("high"), off.alias("off")), "tilts")
        if (now.agg(F.max("off")).first()[0] or 0.0) <= tolerance:
            break
    else:
        raise RuntimeError(f"tilts did not settle within {steps} steps")
    solved = now.select("source", F.round("tilt", 12).alias("tilt"))
    same = targets["source"].eqNullSafe(solved["source"])
    none = F.when(F.col("target") <= 0, F.lit(-1e9))
    return targets.join(solved, same, "left").select(targets["source"], "source_size", "target", F.coalesce("tilt", none).alias("tilt"))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """What `copies` needs to know of each source of `docs` (doc_id, text, source).

    Rows (source, source_size, target, tilt, coarse, fine): a document's rate gives its whole
    copies, and those that come first in the order of their remainder less a hash of the document
    get one more, down to the bin (coarse, fine) with which the source comes closest to its target.
    """
    rows = settle(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sizes = settle(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    targets = settle(source_targets(sizes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), weights, most), "targets")
    plan = settle(solve_tilts(sizes, targets, most), "plan")
    rated = with_rates(rows, plan, most).where("size > 0")

    whole = rated.groupBy("source").agg(F.sum(F.col("size") * F.col("_whole")).alias("_sure"))
    plan = plan.join(whole, plan["source"].eqNullSafe(whole["source"]), "left").drop(whole["source"]).withColumn(
        "_need", F.col("target") - F.coalesce("_sure", F.lit(0))).drop("_sure")
    first = rated.where("_more").groupBy("source", "_coarse").agg(F.sum("size").alias("words"))
    plan = _threshold(plan, first, "_coarse", "coarse", False)
    inner = with_rates(rows, settle(plan, "plan"), most).where("_more and size > 0 and _coarse = coarse").groupBy("source", "_fine").agg(F.sum("size").alias("words"))
    return settle(_threshold(plan, inner, "_fine", "fine", True).drop("_need"), "plan")


def _threshold(plan: DataFrame, bins: DataFrame, bin_: str, name: str, nearest: bool) -> DataFrame:
    """Take bins from the highest down while their words fit in `_need`; `name` is the first that does not.

    With `nearest`, that bin is taken as well where this brings the source closer to its target,
    and `name` is then the next lower one.
    """
    order = Window.partitionBy("source").orderBy(F.desc(bin_))
    held = bins.withColumn("_sum", F.sum("words").over(order)).withColumnRenamed("source", "_source")
    joined = plan.join(held, plan["source"].eqNullSafe(held["_source"]), "left")
    room = F.col("_need") - F.col("_sum")
    fits = (room > -F.col("words") / 2) if nearest else (room >= 0)
    stop = F.coalesce(F.max(F.when(~fits, F.col(bin_))), F.lit(-1))
    used = F.coalesce(F.max(F.when(fits, F.col("_sum"))), F.lit(0))
    return (joined.groupBy(*[plan[c] for c in plan.columns]).agg(stop.cast("int").alias(name), used.alias("_used"))
            .withColumn("_need", F.col("_need") - F.col("_used")).drop("_used"))


def with_rates(rows: DataFrame, plan: DataFrame, most: int) -> DataFrame:
    """`rows` (doc_id, source, size) with their source's plan and the parts of their rate."""
    known = plan.withColumnRenamed("source", "_source")
    r = rate(F.col("size"), F.col("tilt"), most)
    # Between 0 and 1: how early the document gets a further copy.
    turn = (r - F.floor(r) - F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 30)) / F.lit(float(1 << 30)) + 1) / 2
    bin_ = F.floor(turn * F.lit(BINS * BINS)).cast("long")
    return (rows.join(known, rows["source"].eqNullSafe(known["_source"])).drop("_source")
            .withColumn("_whole", F.floor(r)).withColumn("_more", r < most)
            .withColumn("_coarse", F.shiftright(bin_, 12).cast("int")).withColumn("_fine", bin_.bitwiseAND(BINS - 1).cast("int")))


def with_copies(docs: DataFrame, plan: DataFrame, most: int = 3) -> DataFrame:
    """(doc_id, size, source_size, target, copies, row) of `docs`; `row` holds all its columns.

    copies is how often to take a document, `most` times at most. One without words adds nothing to
    its source and is taken once or twice. Equal rows get equal numbers. A null source is one more source.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("row"))
    first, second = F.col("_coarse"), F.col("_fine")
    further = F.col("_more") & ((first > F.col("coarse")) | (first == F.col("coarse")) & (second > F.col("fine")))
    return with_rates(rows, plan, most).select(
        "doc_id", "size", "source_size", "target", (F.col("_whole") + further.cast("int")).cast("int").alias("copies"), "row")


def mix_documents(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken, the words that the mix takes, repeats counted.

    Sources weigh 5, 2, 1 in turn, and no document is taken more than three times.
    """
    docs = docs.select("doc_id", "text", "source")
    return with_copies(docs, mixing_plan(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
