"""Request validation, trip extraction, rejects and scoring, with a fixed stand-in predictor."""

import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from tripflow.operators import requests as Q

TRIP = {"trip_distance": 3.04, "PULocationID": 41, "DOLocationID": 244,
        "pickup_hour": 14, "pickup_minute": 18, "pickup_second": 39}
SHUFFLED = {k: TRIP[k] for k in ["pickup_second", "DOLocationID", "trip_distance", "pickup_hour", "PULocationID", "pickup_minute"]}


@pytest.fixture(scope="module")
def fixed_model():
    """Predicts 120 + 150 x distance, so expected durations are exact."""
    return PipelineModel(stages=[SQLTransformer(statement="SELECT *, 120 + 150 * trip_distance AS prediction FROM __THIS__")])


def requests(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "request_id bigint, body string")


BODIES = [
    json.dumps({"trips": [TRIP]}),                      # 0 scored
    json.dumps({"trips": [SHUFFLED, TRIP]}, indent=2),  # 1 key order and pretty print do not matter
    "{}",                                               # 2 missing trips
    json.dumps({"rides": []}),                          # 3 missing trips
    json.dumps({"trips": None}),                        # 4 passes validation, cannot be scored
    "[1]",                                              # 5 not an object
    "not json",                                         # 6 invalid
    '{"trips": [{"trip_distance": 1',                   # 7 truncated
    json.dumps({"trips": []}),                          # 8 empty list
    None,                                               # 9 null body
    "",                                                 # 10 empty body
    json.dumps({"trips": [dict(TRIP, trip_distance="3.04"), 7, TRIP]}),  # 11 two bad trips
    json.dumps({"trips": [TRIP], "extra": 1}),          # 12 extra keys are ignored
    json.dumps({"trips": [dict(TRIP, PULocationID=2.5)]}),  # 13 float zone
    '{"trips": []} trailing',                           # 14 text after the document
]


def test_validate(spark):
    got = {r["request_id"]: (r["status"], r["error"]) for r in Q.validate_requests(requests(spark, BODIES)).collect()}
    assert got[0] == (200, None) and got[1] == (200, None) and got[4] == (200, None) and got[8] == (200, None)
    assert got[2] == (400, "Missing fields.") and got[3] == (400, "Missing fields.")
    for i in (5, 6, 7, 9, 10, 14):
        assert got[i][0] == 400 and got[i][1] and got[i][1] != "Missing fields."


def test_rejects(spark):
    got = {r["request_id"]: (r["reason"], r["bad_trips"]) for r in Q.request_rejects(requests(spark, BODIES)).collect()}
    assert got == {
        2: ("missing_trips", None), 3: ("missing_trips", None), 4: ("trips_not_list", None),
        5: ("not_object", None), 6: ("invalid_json", None), 7: ("invalid_json", None),
        9: ("invalid_json", None), 10: ("invalid_json", None), 11: ("bad_trip", 2), 13: ("bad_trip", 1),
        14: ("invalid_json", None),
    }


def test_request_trips_positions_and_types(spark):
    rows = Q.request_trips(requests(spark, BODIES)).collect()
    by_key = {(r["request_id"], r["position"]): r for r in rows}
    assert by_key[(1, 0)]["PULocationID"] == 41 and by_key[(1, 1)]["pickup_second"] == 39
    assert by_key[(11, 0)]["trip_distance"] is None and by_key[(11, 0)]["PULocationID"] == 41
    assert by_key[(11, 1)]["trip_distance"] is None and by_key[(11, 1)]["pickup_hour"] is None
    assert by_key[(13, 0)]["PULocationID"] is None
    assert {k[0] for k in by_key} == {0, 1, 11, 12, 13}


def test_score(spark, fixed_model):
    got = {r["request_id"]: r for r in Q.score_requests(requests(spark, BODIES), fixed_model).collect()}
    assert len(got) == len(BODIES)
    assert got[0]["status"] == 200 and got[0]["durations"] == [pytest.approx(576.0)]
    assert [round(x, 6) for x in got[1]["durations"]] == [576.0, 576.0]
    assert got[8]["status"] == 200 and got[8]["durations"] == []
    assert got[2]["status"] == 400 and got[2]["error"] == "Missing fields." and got[2]["durations"] is None
    for i in (4, 5, 6, 7, 9, 10, 11, 13, 14):
        assert got[i]["status"] == 400 and got[i]["error"] and got[i]["durations"] is None


def test_order_is_kept_for_long_requests(spark, fixed_model):
    trips = [dict(TRIP, trip_distance=float(i)) for i in range(500)]
    scored = Q.score_requests(requests(spark, [json.dumps({"trips": trips})]), fixed_model).first()
    assert scored["durations"] == [120.0 + 150.0 * i for i in range(500)]


def test_response_bodies(spark, fixed_model):
    bodies = {r["request_id"]: json.loads(r["body"]) for r in
              Q.response_bodies(Q.score_requests(requests(spark, BODIES), fixed_model)).collect()}
    assert bodies[0] == {"durations": [576.0]}
    assert bodies[3] == {"error": "Missing fields."}
    assert bodies[8] == {"durations": []}
