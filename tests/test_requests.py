"""Bodies of the request log: one JSON object is told from everything else.  All bodies are made up for the test."""

from encore.sources.requests import parse_requests
from tests.builders import request, tables

OBJECTS = ['{"name":"a","name":"b","email":null}', ' \n{"name":"b","email":"e"}\t']
OTHERS = ['{"a":1}] [{"b":1}', '{"a":1}]}', '{"a":1},{"b":2}', '{"a":1} x', '{"a":1', "[1]", "[]", "null", "5", "", " "]


def test_one_object_is_told_from_everything_else(spark):
    bodies = [*OBJECTS, *OTHERS, None]
    log = [request(i, "2026-01-01 00:00:00", 1, "POST", "/api/publisher", b) for i, b in enumerate(bodies)]
    got = {r.request_id: r for r in parse_requests(tables(spark, requests=log).requests).collect()}
    assert [got[i].json_ok for i in range(len(bodies))] == [True] * len(OBJECTS) + [False] * len(OTHERS) + [True]
    assert all(got[i].missing_fields == [] for i in range(len(bodies)))
    assert all(got[i].body_v.toPython()["name"] == "b" for i in range(len(OBJECTS)))  # the last of repeated keys
