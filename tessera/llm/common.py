"""Helpers that several corpus operators share: written tables, numbering, components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path

#: The characters that separate words: space and \x09 to \x0D.
SPACES = r"[\x20\x09-\x0D]"


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared folder and return it as a table read from there.

    Later steps start from the files, so a lost executor costs only its own tasks.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str,
             cells: int = 256) -> DataFrame:
    """Add `name`: gapless numbers from 0 within each group, null groups included.

    A group is dealt into `cells` by the hash of its order columns and each cell is numbered on
    its own, so a group holding most of the rows still spreads over many tasks. Rows equal in
    `order` are numbered in any order. `df` is read twice and must give the same rows each time.
    """
    cell = F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int")
    dealt = df.withColumns({f"_g{i}": F.struct(F.col(g)) for i, g in enumerate(groups)} | {"_cell": cell})
    keys = [f"_g{i}" for i in range(len(groups))] + ["_cell"]
    before = Window.partitionBy(*keys[:-1]).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys).agg(F.count("*").alias("_n"))
              .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (dealt.withColumn("_inside", inside).join(starts, keys)
            .withColumn(name, (F.col("_start") + F.col("_inside")).cast("long"))
            .drop(*keys, "_inside", "_start"))


def group_key(value: Column) -> Column:
    """Text that stands for `value` in joins and sorts: '' for null, which comes first, else '=' and the value."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def ranked(df: DataFrame, group: str, order: Sequence[str], ties: Sequence[str] = ()) -> DataFrame:
    """Add `rank` and `size`: gapless numbers from 0 within each value of `group`, and its rows.

    Rows are numbered by `order` and then `ties`, nulls first. They are dealt by ranges of `group` and
    `order`, each range is numbered on its own and starts where the ones before it end, so a group
    that holds most of the rows spreads over many tasks. `group` must not be null. Writes `df` once.
    """
    def rising(names: Sequence[str]) -> list[Column]:
        return [F.col(c).asc_nulls_first() for c in names]

    dealt = settle(df.repartitionByRange(*rising([group, *order])).withColumn("_part", F.spark_partition_id()), "ranges")
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "_part").agg(F.count("*").alias("_n")).select(
        group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), F.sum("_n").over(whole).alias("size"))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*rising([*order, *ties]))) - 1
    return (dealt.withColumn("_inside", inside).join(starts, [group, "_part"])
            .withColumn("rank", F.col("_start") + F.col("_inside")).drop("_part", "_start", "_inside"))


def components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """Connected components of the undirected `edges` (a, b), as rows (id, component).

    `component` is the smallest id reachable. Each round moves every edge onto the smallest
    neighbour of one of its ends (alternating large and small stars), until the edges are
    stars; the number of rounds grows with the logarithm of the longest chain. Loops and
    repeated edges are allowed; an id without edges has no row.
    """
    def star(pairs: DataFrame, large: bool) -> DataFrame:
        """pairs (u, v), both directions for large stars, v < u for small ones."""
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        joined = pairs.join(least, "u")
        if large:
            moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        else:
            moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
                least.select("u", F.col("m").alias("v")))
        return moved.where("u <> v").distinct()

    def state(pairs: DataFrame) -> tuple:
        row = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        return tuple(row)

    now = settle(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .distinct(), "edges")
    seen = state(now)
    for _ in range(rounds):
        if not seen[0]:
            break
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = star(both, True)
        now = settle(star(large, False), "edges")
        was, seen = seen, state(now)
        if was == seen:
            break
    else:
        raise RuntimeError(f"components did not settle within {rounds} rounds")
    members = now.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.union(now.select("v", "v").distinct())


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))
