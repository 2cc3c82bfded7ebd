"""The metric request service as batch jobs.

All submitted requests are answered by one job per metric: each request is
a zone set of its own (its features), with its own parameters and its own
bounding box, so one coverage join and one raster pass serve every request
of a metric together.  Rejections carry their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import seasons as S
from tessera.operators import raster as R
from tessera.operators.tables_io import stored, upsert_versioned
from tessera.plans import metrics as M
from tessera.plans.jobs import UNITS, in_unit
from tessera.sources import requests as Q
from tessera.sources.tables import Tables

ANSWER_COLUMNS = ["request_id", "zone_id", "zone_pos", "metric", "value"]


def _request_zones(req_ok: DataFrame, requests: DataFrame) -> DataFrame:
    """Zones of accepted requests in the shape the metrics expect (zone_set = request_id)."""
    z = Q.parse_request_zones(requests).join(req_ok.select("request_id"), "request_id")
    return z.select(F.col("request_id").alias("zone_set"), "zone_id", "zone_pos", "crs", "geom_type",
                    "properties", "geometry")


def answer_requests(spark: SparkSession, root: str, requests: DataFrame | None = None):
    """(answers, rejections) for every request in ``requests`` (default: the table)."""
    t = Tables(spark, root)
    requests = t.metric_requests if requests is None else requests
    problems = Q.request_problems(requests)
    first_problem = stored(problems.groupBy("request_id").agg(F.min("problem").alias("reason")), "problems")
    ok = stored(Q.earliest_submissions(requests).select("request_id", "metric", "parameters").join(
        first_problem, "request_id", "left_anti"), "accepted")
    params = ok.select("request_id", "metric", F.try_parse_json("parameters").alias("p"))
    metrics = ok.select(F.col("request_id").alias("zone_set"), "metric")
    zones = stored(_request_zones(ok, requests).join(metrics, "zone_set"), "zones")

    def sets(metric):
        return params.where(F.col("metric") == metric).select(F.col("request_id").alias("zone_set"), "p")

    def zones_of(metric):
        return zones.where(F.col("metric") == metric).drop("metric")

    answers = []
    rejected = [first_problem]
    # temperature: requests without a matching scene are rejected, not failed
    tp = sets("temperature").select(
        "zone_set", F.try_variant_get("p", "$.year", "double").cast("int").alias("year"),
        F.try_variant_get("p", "$.season", "string").alias("season"))
    tz = zones_of("temperature")
    tgrid = t.grid(R.THERMAL)
    chosen = M.thermal_selection(tz, t.scenes, tp)
    no_scene = tp.select("zone_set").join(chosen.select("zone_set").distinct(), "zone_set", "left_anti")
    rejected.append(no_scene.select(F.col("zone_set").alias("request_id"), F.lit("no_scene").alias("reason")))
    temp = M.temperature_for_sets(tz, t.scenes, t.thermal_pixels, tgrid, tp, fail_when_empty=False, chosen=chosen)
    answers.append(temp.join(no_scene, "zone_set", "left_anti").select(
        "zone_set", "zone_id", "zone_pos", F.lit("temperature").alias("metric"),
        F.col("temperature_c").alias("value")))
    # tree coverage: requests without a canopy image meeting their box are rejected
    cp = sets("tree_coverage").select(
        "zone_set", F.try_variant_get("p", "$.min_tree_height", "double").alias("min_tree_height"))
    cz = zones_of("tree_coverage")
    bounds = M.zone_set_bounds(cz).drop("n_zones")
    images = R.canopy_images_for_sets(bounds, t.scenes)
    no_image = cp.select("zone_set").join(images.select("zone_set").distinct(), "zone_set", "left_anti")
    rejected.append(no_image.select(F.col("zone_set").alias("request_id"), F.lit("no_image").alias("reason")))
    tree = M.tree_coverage_for_sets(cz, t.scenes, t.canopy_pixels, t.grid(R.CANOPY), cp, fail_when_empty=False)
    answers.append(tree.join(no_image, "zone_set", "left_anti").select(
        "zone_set", "zone_id", "zone_pos", F.lit("tree_coverage").alias("metric"),
        F.col("tree_coverage_m2").alias("value")))
    # built-up area for the requested epoch
    ap = sets("urbanized_area").select(
        "zone_set", F.try_variant_get("p", "$.year", "double").cast("int").alias("year"))
    az = zones_of("urbanized_area")
    bgrid = t.grid(R.BUILT)
    if ap.limit(1).count():
        area = M.urbanized_area_for_sets(az, t.built_surface, bgrid, ap)
        answers.append(area.select("zone_set", "zone_id", "zone_pos", F.lit("urbanized_area").alias("metric"),
                                   F.col("urbanized_area_m2").alias("value")))
    yz = zones_of("urbanization_year")
    year = M.urbanization_year_for_sets(yz, t.built_surface, bgrid)
    answers.append(year.select("zone_set", "zone_id", "zone_pos", F.lit("urbanization_year").alias("metric"),
                               F.col("urbanization_year").cast("double").alias("value")))
    # One metric after the other, so that no plan holds them all.
    answers = [stored(a, "answers") for a in answers]
    out = answers[0]
    for a in answers[1:]:
        out = out.unionByName(a)
    out = out.select(F.col("zone_set").alias("request_id"), "zone_id", "zone_pos", "metric", "value")
    rej = rejected[0]
    for r in rejected[1:]:
        rej = rej.unionByName(r)
    return out, rej


def answer_metric_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer rows of every accepted request: one row per request and feature."""
    return answer_requests(spark, root)[0]


def restate_temperature_answers(spark: SparkSession, root: str) -> DataFrame:
    """Temperature requests overtaken by scenes that arrived after them, with each zone's value then and now.

    Both values come from one pass over the pixels: a cell has a mean over all its scenes and one over
    those that were there when the request was submitted.
    """
    t = Tables(spark, root)
    grid = t.grid(R.THERMAL)
    req = Q.earliest_submissions(t.metric_requests).where("metric = 'temperature'")
    ok = stored(req.join(Q.request_problems(t.metric_requests), "request_id", "left_anti").select(
        "request_id", "client_id", "submitted_at", "parameters"), "accepted")
    p = F.try_parse_json("parameters")
    params = ok.select(F.col("request_id").alias("zone_set"), F.try_variant_get(p, "$.year", "double").cast("int").alias("year"),
                       F.try_variant_get(p, "$.season", "string").alias("season"))
    zones = stored(_request_zones(ok, t.metric_requests), "zones")
    arrived = R.thermal_catalog(t.scenes).select("image_id", "ingested_at")
    scenes = stored(M.thermal_selection(zones, t.scenes, params).join(arrived, "image_id").join(
        ok.select(F.col("request_id").alias("zone_set"), "submitted_at"), "zone_set").select(
        "zone_set", "image_id", (F.col("ingested_at") > F.col("submitted_at")).alias("late")), "scenes")
    overtaken = stored(scenes.where("late").groupBy("zone_set").agg(F.count("*").alias("n_late_scenes")), "overtaken")
    cur = stored(zones.join(overtaken.select("zone_set"), "zone_set", "left_semi"), "zones")
    pixels = M.prune_to_window(R.clear_thermal(t.thermal_pixels), grid, M.grid_window(cur, grid))
    seen = M.pixels_of_sets(pixels.select("image_id", "px", "py", "st_b10"), cur, grid, scenes)
    once = seen.groupBy("zone_set", "px", "py", "image_id", "late").agg(F.max("st_b10").alias("st"))
    cells = once.groupBy("zone_set", "px", "py").agg(
        R.to_celsius(F.avg(F.when(~F.col("late"), F.col("st")))).alias("value_then"), R.to_celsius(F.avg("st")).alias("value_now"))
    means = M.zonal_means(cur, grid, cells, ["value_then", "value_now"], ["zone_set"])
    out = M.zone_rows(cur).join(means, M.KEY, "left").join(overtaken, "zone_set").withColumnRenamed("zone_set", "request_id")
    return out.join(ok.select("request_id", "client_id"), "request_id").select(
        "request_id", "client_id", "zone_id", "zone_pos", "n_late_scenes", "value_then", "value_now",
        (F.col("value_now") - F.col("value_then")).alias("change_c"))


#: What each metric's values are called.
VALUE_COLUMNS = {"temperature": "temperature_c", "tree_coverage": "tree_coverage_m2", "urbanized_area": "urbanized_area_m2",
                 "urbanization_year": "urbanization_year"}


def deliveries(answers: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(results, withheld) for the requests that have `answers` (request_id, zone_id, metric, value).

    results: request_id, client_id, metric, column_name, unit, zone_ids, values; both lists have an element
    for each feature of the request's location, in its order, and a null answer stays a null element.
    withheld: request_id, reason. A result is held back whole when an id has no answer or several, when an
    answer's id is unknown, or when a value is infinite or no year that the metric may give.
    """
    answers = stored(answers, "answers")
    asked = Q.earliest_submissions(requests).select("request_id", "client_id", "metric")
    given = answers.groupBy("request_id", "zone_id").agg(F.count("*").alias("n"), F.first("value").alias("value"),
                                                         F.max(F.abs("value")).alias("size"))
    features = Q.parse_request_zones(requests).select("request_id", "zone_id", "zone_pos").join(
        answers.select("request_id").distinct(), "request_id", "left_semi")
    rows = features.join(given, ["request_id", "zone_id"], "full").join(asked, "request_id", "left")
    year = F.col("metric") == "urbanization_year"
    reason = (F.when(F.col("zone_pos").isNull(), "unknown_id").when(F.col("n").isNull(), "missing_id").when(F.col("n") > 1, "repeated_id")
              .when(F.col("size") == float("inf"), "infinite_value")
              .when(year & F.col("value").isNotNull() & ~F.col("value").isin(*map(float, R.EPOCHS)), "unsupported_year"))
    lists = rows.withColumn("reason", reason).groupBy("request_id", "client_id", "metric").agg(
        F.min("reason").alias("reason"), F.sort_array(F.collect_list(F.struct("zone_pos", "zone_id", "value"))).alias("rows"))
    lists = stored(lists, "results")

    def of_metric(names: dict[str, str]):
        return F.create_map(*(F.lit(x) for pair in names.items() for x in pair))[F.col("metric")]
    results = lists.where("reason is null").select(
        "request_id", "client_id", "metric", of_metric(VALUE_COLUMNS).alias("column_name"),
        of_metric({m: UNITS[c] for m, c in VALUE_COLUMNS.items()}).alias("unit"),
        F.col("rows.zone_id").alias("zone_ids"), F.col("rows.value").alias("values"))
    return results, lists.where("reason is not null").select("request_id", "reason")


def publish_request_results(spark: SparkSession, root: str) -> DataFrame:
    """Each answered request as one result: values in input order with column name, unit and nulls."""
    return deliveries(answer_metric_requests(spark, root), Tables(spark, root).metric_requests)[0]


def write_deliveries(results: DataFrame, withheld: DataFrame, path: str) -> None:
    """Write one table per metric, a row per request and zone in input order, and the withheld requests with their reasons.

    The value column has the metric's name for it and carries its unit in the metadata.
    """
    for metric, column in VALUE_COLUMNS.items():
        rows = results.where(F.col("metric") == metric).select("request_id", "client_id", F.posexplode(F.arrays_zip("zone_ids", "values")).alias("zone_pos", "z"))
        value = F.col("z.values").cast("int") if column == "urbanization_year" else F.col("z.values")
        rows.select("request_id", "client_id", F.col("z.zone_ids").alias("zone_id"), "zone_pos", value.alias(column)).select(
            "request_id", "client_id", "zone_id", "zone_pos", in_unit(column)).orderBy("request_id", "zone_pos").write.parquet(f"{path.rstrip('/')}/{metric}")
    withheld.write.parquet(f"{path.rstrip('/')}/withheld")


def write_answers(answers: DataFrame, rejections: DataFrame, path: str) -> None:
    """Answers partitioned by metric, rejections beside them (re-runs replace both)."""
    answers.write.mode("overwrite").partitionBy("metric").parquet(f"{path.rstrip('/')}/answers")
    rejections.write.mode("overwrite").parquet(f"{path.rstrip('/')}/rejections")


def request_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day of first submission and metric: requests received, retries, rejections."""
    t = Tables(spark, root)
    req = Q.earliest_submissions(t.metric_requests)
    bad = Q.request_problems(t.metric_requests).select("request_id").distinct().withColumn("rejected", F.lit(1))
    j = req.join(bad, "request_id", "left")
    return j.groupBy(S.utc_date(F.col("submitted_at")).alias("day"), "metric").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(F.col("n_rows") - 1).cast("long").alias("n_retries"),
        F.sum(F.coalesce("rejected", F.lit(0))).cast("long").alias("n_rejected"))


def zone_result_updates(spark: SparkSession, root: str, answers: DataFrame | None = None) -> DataFrame:
    """Answer rows keyed for the results table: client, metric, parameters, zone."""
    t = Tables(spark, root)
    answers = answer_metric_requests(spark, root) if answers is None else answers
    req = Q.earliest_submissions(t.metric_requests).select(
        "request_id", "client_id", "submitted_at", Q.param_key(F.col("parameters")).alias("param_key"))
    return answers.join(req, "request_id").select(
        "client_id", "metric", "param_key", "zone_id", "value", "request_id", "submitted_at")


RESULT_KEY = ["client_id", "metric", "param_key", "zone_id"]


def _result_order():
    return [F.col("submitted_at").desc(), F.col("request_id").desc()]


def merge_zone_results(spark: SparkSession, root: str) -> DataFrame:
    """Results table content: per key the row of the latest submission (ties: larger request_id)."""
    from tessera.operators.tables_io import keep_latest
    return keep_latest(zone_result_updates(spark, root), RESULT_KEY, _result_order())


def merge_zone_results_into(spark: SparkSession, root: str, path: str) -> str:
    """Upsert the answers into the keyed results table at ``path``; returns the new snapshot."""
    return upsert_versioned(zone_result_updates(spark, root), path, RESULT_KEY, _result_order())


def parse_request_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone rows of every request's GeoJSON location (earliest submission)."""
    return Q.parse_request_zones(Tables(spark, root).metric_requests)


def validate_metric_requests(spark: SparkSession, root: str) -> DataFrame:
    """Why requests are unacceptable: one row per request and problem."""
    return Q.request_problems(Tables(spark, root).metric_requests)
