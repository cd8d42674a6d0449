import json

from pingflow.operators import parse
from tests.helpers import as_dicts, lines_df, ping


def test_rescued_data(spark):
    # made-up lines for the test, some deliberately truncated or not JSON objects
    lines = [
        ping(),
        ping(extra='"speed":7,"o":{"k":[1,2]}'),
        '{"TRUCK_ID":"A","latitude":1,"longitude":2,"event_ts":"2026-03-03T10:00:00Z"}',
        "{\"truck_id\":\"A\"",
        "[1,2]",
        "",
    ]
    out = as_dicts(parse.parse_pings(lines_df(spark, lines)))
    assert [r["line_no"] for r in out] == [1, 2, 3, 4, 5]  # the blank line gives no row
    assert out[0]["_rescued_data"] is None
    assert json.loads(out[1]["_rescued_data"]) == {"speed": 7, "o": {"k": [1, 2]}}
    assert out[2]["truck_id"] is None and json.loads(out[2]["_rescued_data"]) == {"TRUCK_ID": "A"}
    for r in out[3:]:
        assert r["truck_id"] is None and r["latitude"] is None
        assert "_corrupt_record" in json.loads(r["_rescued_data"])


def test_field_text_by_json_type(spark):
    line = '{"truck_id":123,"latitude":41.850000,"longitude":true,"event_ts":{"a":1}}'
    r = parse.parse_pings(lines_df(spark, [line])).collect()[0]
    assert r.truck_id == "123"
    assert float(r.latitude) == 41.85
    assert r.longitude == "true"
    assert json.loads(r.event_ts) == {"a": 1}


def test_malformed_lines(spark):
    # made-up, deliberately broken lines
    lines = [ping(), "[1,2]", '{"a":1}{"b":2}', '{"a":1} x', "42", "null", "{\"truck_id\":", "text", ""]
    got = [r.line_no for r in parse.malformed(lines_df(spark, lines)).orderBy("line_no").collect()]
    assert got == [2, 3, 4, 5, 6, 7, 8]


def test_rescued_fields_keys(spark):
    lines = [ping(extra='"speed":1,"heading":2'), ping(), "oops"]
    out = as_dicts(parse.rescued_fields(lines_df(spark, lines)))
    assert [(r["line_no"], r["rescued_keys"]) for r in out] == [(1, ["heading", "speed"]), (3, [])]
    assert all(r["rescued"] is not None for r in out)


def test_text_after_an_object_and_repeated_keys(spark):
    # made-up lines: only the last three are single objects
    lines = ['{"truck_id":"A"}]', '{"truck_id":"A"}] x', '{"truck_id":"A"},0', '{"truck_id":"A","truck_id":"B","x":1}', '{"truck_id":"C","o":{"k":1,"k":2}}', ' {"truck_id":"D"} ']
    got = parse.parse_pings(lines_df(spark, lines)).orderBy("line_no").collect()
    assert [r.truck_id for r in got] == [None, None, None, "B", "C", "D"]
    assert ["_corrupt_record" in (r._rescued_data or "") for r in got] == [True] * 3 + [False] * 3


def test_a_pings_fields_come_from_its_line_in_one_step(spark):
    got = parse.parse_pings(lines_df(spark, [ping(extra='"speed":7')])).where("truck_id = 'TRK-1' AND _rescued_data IS NOT NULL")
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate inline") == 1  # each further one would write all values anew
    assert plan.index("Filter") < plan.index("Generate inline")  # what is kept is decided on parsed values
    assert got.count() == 1
