"""Requests put together at random from sound and broken pieces, and judged by the pieces used."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tessera.functions.seasons import SEASONS, TEMPERATURE_YEARS
from tessera.operators.raster import EPOCHS
from tessera.sources import requests as Q
from tessera.sources.tables import SCHEMAS

START = dt.datetime(2023, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
#: For each metric its fields, with values that fit and values that don't.
FIELDS = {
    "temperature": {"year": ([*TEMPERATURE_YEARS, float(TEMPERATURE_YEARS[0])], [1999, 2026, "2023", None, 2023.5, True]),
                    "season": (SEASONS, ["SPRING", "", 3, None, "spring "])},
    "tree_coverage": {"min_tree_height": ([0, -12, 7.0, 10 ** 20], [0.1, "7", None, False, [7]])},
    "urbanized_area": {"year": (EPOCHS, [1970, 2030, 1976, "2000", None])},
    "urbanization_year": {},
}


def shape(rng, kind):
    """A geometry of made-up coordinates, and its parts as rings of vertices."""
    rings = [[[rng.randint(-99, 99) / 4, rng.randint(-99, 99) / 4] for _ in range(rng.randint(3, 6))] for _ in range(rng.randint(1, 2))]
    if kind == "Polygon":
        return {"type": kind, "coordinates": rings}, [rings]
    if kind == "MultiPolygon":
        return {"type": kind, "coordinates": [rings, rings[:1]]}, [rings, rings[:1]]
    return {"type": kind, "coordinates": rings[0][0] if kind == "Point" else rings[0]}, []


def location(rng):
    """A sound FeatureCollection."""
    features = []
    for i in range(rng.randint(1, 5)):
        feature = {"type": "Feature", "id": f"{rng.choice(['lot', 'Ü', ' '])}{i}", "geometry": shape(rng, rng.choice(["Polygon", "MultiPolygon"]))[0]}
        features.append(feature | ({"properties": {"n": i, "ß": None}} if rng.random() < 0.5 else {}))
    name = rng.choice(["EPSG:32614", "EPSG:4326", "EPSG:3857", "epsg:4326"])
    return {"type": "FeatureCollection", "crs": {"type": "name", "properties": {"name": name}}, "features": features}


def some(rng, place):
    return rng.choice(place["features"])


#: What makes a sound location unacceptable.
DAMAGES = {
    "no features": lambda rng, place: place["features"].clear(),
    "not a collection": lambda rng, place: place.update(type="Feature"),
    "no crs": lambda rng, place: place.pop("crs"),
    "other crs": lambda rng, place: place["crs"]["properties"].update(name="EPSG:25832"),
    "no id": lambda rng, place: some(rng, place).pop("id"),
    "numeric id": lambda rng, place: some(rng, place).update(id=12),
    "repeated id": lambda rng, place: place["features"].append(dict(some(rng, place))),
    "point": lambda rng, place: some(rng, place).update(geometry=shape(rng, "Point")[0]),
    "line": lambda rng, place: some(rng, place).update(geometry=shape(rng, "LineString")[0]),
    "half a vertex": lambda rng, place: some(rng, place).update(geometry={"type": "Polygon", "coordinates": [[[1, 2], [3], [4, 5]]]}),
}


def parameters(rng, metric):
    """Parameters as sent, and whether they fit the metric."""
    fields = FIELDS[metric]
    values = {name: rng.choice(fits) for name, (fits, _) in fields.items()}
    fault = rng.choice(["none", "none", "value", "lacks", "extra", "absent"])
    if fault == "extra":
        return values | {"unit": 1}, False
    if not fields:
        return rng.choice([None, {}]), True
    name = rng.choice(list(fields))
    if fault == "value":
        values[name] = rng.choice(fields[name][1])
    elif fault == "lacks":
        del values[name]
    return None if fault == "absent" else values, fault == "none"


def requests(seed, count=400):
    """(row, problems) of made-up requests."""
    rng, out = random.Random(seed), []
    for i in range(count):
        metric, place, problems = rng.choice(list(FIELDS)), location(rng), set()
        sent, fits = parameters(rng, metric)
        text = None if sent is None else json.dumps(sent)
        if not fits:
            problems.add("bad_parameters")
        if rng.random() < 0.1:
            metric, problems = metric.upper(), {"unknown_metric"}
        if text and rng.random() < 0.1:
            text, problems = rng.choice([text[:-1], "[]", "7"]), problems - {"bad_parameters"} | {"bad_json"}
        where = None
        if rng.random() < 0.4:
            DAMAGES[rng.choice(list(DAMAGES))](rng, place)
            problems.add("bad_location")
        elif rng.random() < 0.1:
            where, problems = json.dumps(place)[:-2], problems | {"bad_json"}
        out.append(((f"r{i}", START + dt.timedelta(minutes=i), f"c{i % 7}", metric, text, where or json.dumps(place)), problems))
    return out


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["metric_requests"])


def test_problems_follow_from_the_broken_pieces(spark):
    made = requests(6)
    got = {row[0]: set() for row, _ in made}
    for r in Q.request_problems(frame(spark, [row for row, _ in made])).collect():
        got[r.request_id].add(r.problem)
    for row, want in made:
        assert got[row[0]] == want, row
    assert {p for _, want in made for p in want} == {"unknown_metric", "bad_json", "bad_parameters", "bad_location"}


def test_zones_keep_ids_order_and_geometry(spark):
    made = [row for row, want in requests(7, 60) if not want]
    got = {}
    for r in Q.parse_request_zones(frame(spark, made)).orderBy("request_id", "zone_pos").collect():
        got.setdefault(r.request_id, []).append(r)
    assert len(got) == len(made) > 5
    for request_id, *_, text in made:
        place = json.loads(text)
        assert [r.zone_pos for r in got[request_id]] == list(range(len(place["features"])))
        for r, feature in zip(got[request_id], place["features"]):
            kind, parts = feature["geometry"]["type"], feature["geometry"]["coordinates"]
            assert (r.zone_id, r.geom_type, r.crs) == (feature["id"], kind, place["crs"]["properties"]["name"])
            assert [[[[v.x, v.y] for v in ring] for ring in part] for part in r.geometry] == ([parts] if kind == "Polygon" else parts)
            assert (r.properties and json.loads(r.properties)) == feature.get("properties")


def test_retries_count_and_the_first_submission_stands(spark):
    made = [row for row, _ in requests(8, 12)]
    later = [(row[0], row[1] + dt.timedelta(days=n), *row[2:]) for n, row in enumerate(made)]
    got = {r.request_id: (r.n_rows, r.minute) for r in Q.earliest_submissions(frame(spark, later[1:] + made)).select(
        "request_id", "n_rows", F.unix_seconds("submitted_at").alias("minute")).collect()}
    assert got == {row[0]: (1 + (n > 0), int(row[1].timestamp())) for n, row in enumerate(made)}


def test_equal_parameters_have_one_key(spark):
    texts = ['{"b": 1, "a": "x"}', '{ "a":"x","b":1 }', "{}", None]
    keys = [r.k for r in spark.createDataFrame([(t,) for t in texts], "p string").select(Q.param_key(F.col("p")).alias("k")).collect()]
    assert keys[0] == keys[1] == '{"a":"x","b":1}' and keys[2] == keys[3] == "{}"
