"""Checks on metric results against their zones.

Each check returns a DataFrame of violations (empty when the result is
acceptable); ``strict`` raises on the first violation instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import raster as R

VIOLATION_COLUMNS = ["problem", "zone_id", "detail"]


def _violation(df: DataFrame, problem: str, detail, by: Sequence[str] = ()) -> DataFrame:
    return df.select(F.lit(problem).alias("problem"), F.col("zone_id").cast("string").alias("zone_id"),
                     detail.cast("string").alias("detail"), *by)


def _whole(df: DataFrame, problem: str, detail: str, by: Sequence[str]) -> DataFrame:
    """One violation that concerns the whole result."""
    columns = "problem string, zone_id string, detail string" + "".join(f", {c} string" for c in by)
    return df.sparkSession.createDataFrame([(problem, None, detail, *[None] * len(by))], columns)


def check_result_ids(values: DataFrame, zones: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Missing, unknown, duplicate and non-string ids of a result against its zones.

    `by` names columns within whose values ids are unique, such as the zone set.
    """
    if not isinstance(values.schema["zone_id"].dataType, T.StringType):
        return _whole(values, "bad_id_type", str(values.schema["zone_id"].dataType), by)
    keys = [*by, "zone_id"]
    ids, given = zones.select(*keys), values.select(*keys)
    missing = _violation(ids.join(given, keys, "left_anti"), "missing_id", F.lit(None), by)
    extra = _violation(given.join(ids, keys, "left_anti"), "unknown_id", F.lit(None), by)
    dup = given.groupBy(*keys).count().where(F.col("count") > 1)
    return missing.unionByName(extra).unionByName(_violation(dup, "duplicate_id", F.col("count"), by))


def check_result_shape(result: DataFrame, zones: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Wrong column name, rows out of zone order, or infinite values.

    ``result`` must carry ``zone_id``, ``zone_pos`` (its row order) and the
    metric column; ``zones`` gives each zone's input position.
    """
    if column not in result.columns or "zone_id" not in result.columns:
        return _whole(result, "bad_column", ",".join(result.columns), by)
    keys = [*by, "zone_id"]
    expected = zones.select(*keys, F.col("zone_pos").alias("_expected"))
    order = result.join(expected, keys).where(F.col("zone_pos") != F.col("_expected"))
    inf = result.where(F.abs(F.col(column).cast("double")) == F.lit(float("inf")))
    return (check_result_ids(result, zones, by)
            .unionByName(_violation(order, "out_of_order", F.col("zone_pos"), by))
            .unionByName(_violation(inf, "infinite_value", F.col(column), by)))


def check_epochs(df: DataFrame, column: str) -> DataFrame:
    """Values that are neither null nor exactly a supported epoch (1985.5, 2030, inf, booleans)."""
    spark = df.sparkSession
    if isinstance(df.schema[column].dataType, T.BooleanType):
        return spark.createDataFrame([("bad_type", None, "boolean")], "problem string, zone_id string, detail string")
    v = F.col(column).cast("double")
    bad = df.where(v.isNotNull() & ~F.isnan(v) & ~v.isin(*[float(e) for e in R.EPOCHS]))
    return _violation(bad, "unsupported_epoch", F.col(column))


def strict(violations: DataFrame) -> None:
    first = violations.limit(1).collect()
    if first:
        raise ValueError(f"result rejected: {first[0].asDict()}")
