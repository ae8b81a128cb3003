"""Raw feed responses: parsing, rejections, order audit and field census."""

import json

import pytest
from pyspark.errors import AnalysisException

from fleetlake.plans.feed import land_feed_responses, land_polls, poll_outcomes, read_poll_log, read_rejected_polls
from fleetlake.plans.layers import LakePaths
from fleetlake.sources import feed
from fleetlake.sources.lake import read_bronze
from fleetlake.sources.tables import read_feed_responses

SCHEMA = "response_id bigint, requested_amount int, requested_at timestamp, http_status int, content_type string, body string"


def _responses(spark, rows):
    return spark.createDataFrame([(i, 10, None, s, "application/json", b) for i, s, b in rows], SCHEMA)


def test_parse_fields_and_rejections(spark):
    # Response bodies made up for the test.
    good = json.dumps([
        {"vin": "A", "timestamp": "EXACT_TIME", "gearPosition": 3, "velocity": "12.5", "wipersState": True, "extra": 1},
        {"vin": "B", "timestamp": "n/a", "velocity": "NaN", "latitude": 1.5},
        {"vin": 5, "timestamp": " 1740787200001 ", "velocity": 7},
    ])
    # A Python float cannot hold this number, so its digits go into the text as sent.
    good = good.replace('"EXACT_TIME"', "1740787200000.9999999")
    rows = [(1, 200, good), (2, 500, '{"error": "x"}'), (3, None, None), (4, 200, '[{"vin": "C"'),
            (5, 200, "[]"), (6, 200, '{"vin": "D"}')]
    parsed = feed.parse_responses(_responses(spark, rows))
    reasons = {r.response_id: r.reason for r in feed.rejections(parsed).collect()}
    assert reasons == {2: "http_error", 3: "timeout", 4: "invalid_json", 6: "not_an_array"}
    msgs = feed.messages_from_responses(parsed).orderBy("ingest_seq").collect()
    assert [m.ingest_seq for m in msgs] == [(1 << 32) + i for i in range(3)]
    assert msgs[0].timestamp == "1740787200000.9999999" and msgs[0].gearPosition == "3"
    assert msgs[0].velocity == 12.5 and msgs[0].wipersState is True
    assert msgs[1].velocity is None and msgs[1].latitude == 1.5
    assert msgs[2].vin == "5" and msgs[2].velocity == 7.0


def test_order_labels(spark):
    bodies = {
        1: [1, 2, 2, 3], 2: [3, 2, None, 1], 3: [1, 3, 2], 4: [], 5: [5], 6: ["x", None],
    }
    rows = [(i, 200, json.dumps([{"timestamp": t} for t in ts])) for i, ts in bodies.items()]
    parsed = feed.parse_responses(_responses(spark, rows))
    got = {r.response_id: (r.n_times, r.order_label) for r in feed.response_order(parsed).collect()}
    assert got == {1: (4, "sorted_asc"), 2: (3, "sorted_desc"), 3: (3, "UNSORTED"), 4: (0, "UNSORTED"),
                   5: (1, "sorted_asc"), 6: (0, "UNSORTED")}


def _python_census(bodies):
    census = {}
    for body in bodies:
        for element in body:
            if not isinstance(element, dict):
                continue
            for key, value in element.items():
                c = census.setdefault(key, [0, 0, 0, 0, 0])
                c[0] += 1
                if value is None:
                    c[1] += 1
                elif isinstance(value, bool):
                    c[4] += 1
                elif isinstance(value, (int, float)):
                    c[2] += 1
                elif isinstance(value, str):
                    c[3] += 1
    return {k: tuple(v) for k, v in census.items()}


def _readable_bodies(df):
    out = []
    for r in df.collect():
        if r.http_status != 200 or r.body is None or not r.body.lstrip().startswith("["):
            continue
        try:
            out.append(json.loads(r.body))
        except json.JSONDecodeError:
            continue
    return out


def test_census_and_messages_match_python(spark, small_tables):
    responses = read_feed_responses(spark, small_tables)
    bodies = _readable_bodies(responses)
    got = {r.field: (r.objects, r.as_null, r.as_number, r.as_string, r.as_boolean)
           for r in feed.field_census(responses).collect()}
    assert got == _python_census(bodies)
    assert feed.messages_from_responses(feed.parse_responses(responses)).count() == sum(len(b) for b in bodies)


def test_only_complete_arrays_are_read(spark):
    # Response bodies made up for the test.
    bodies = {
        1: '\n\t [{"vin": "A"}] \r\n', 2: '[{"vin": "A", "vin": "B"}]', 3: "[] trailing", 4: "[1][2]", 5: '[{"vin": "A"}',
        6: "[NaN]", 7: '"text"', 8: "", 9: '[1, null, {"vin": 3.0, "wipersState": 1, "latitude": "1.5", "longitude": 2}]',
    }
    parsed = feed.parse_responses(_responses(spark, [(i, 200, b) for i, b in bodies.items()]))
    assert {r.response_id: r.reason for r in feed.rejections(parsed).collect()} == {
        3: "invalid_json", 4: "invalid_json", 5: "invalid_json", 6: "invalid_json", 7: "not_an_array", 8: "invalid_json",
    }
    found = feed.messages_from_responses(parsed).orderBy("ingest_seq").collect()
    assert [(m.batch_id, m.vin) for m in found] == [(1, "A"), (2, "B"), (9, None), (9, None), (9, "3.0")]
    assert (found[-1].wipersState, found[-1].latitude, found[-1].longitude) == (None, None, 2.0)


def test_long_responses_are_labelled_in_one_pass(spark):
    times = [{"timestamp": 1740787200000 + i} for i in range(50_000)]
    bodies = [json.dumps(times), json.dumps([*times, {"timestamp": "1.5e3"}])]
    parsed = feed.parse_responses(_responses(spark, [(i, 200, b) for i, b in enumerate(bodies)]))
    assert feed.rejections(parsed).isEmpty()
    got = {r.response_id: (r.n_times, r.order_label) for r in feed.response_order(parsed).collect()}
    assert got == {0: (50_000, "sorted_asc"), 1: (50_001, "UNSORTED")}


def test_polls_are_numbered_on_over_several_runs(spark, scratch_dir):
    # Polls made up for the test.
    at = 1740787200000
    one, two = {"vin": "A", "timestamp": at}, {"vin": "B", "timestamp": at}
    bodies = [(3, 200, [one, "x", two]), (5, 500, None), (6, 200, []), (9, 200, [one, two, {"vin": "C", "timestamp": at}]), (12, 200, [one])]
    polls = _responses(spark, [(i, s, None if b is None else json.dumps(b)) for i, s, b in bodies])
    once, twice = LakePaths(f"{scratch_dir}/once"), LakePaths(f"{scratch_dir}/twice")
    land_polls(spark, polls, once)
    for part in (polls.where("response_id < 7"), polls, polls):
        land_polls(spark, part, twice)
    for lake in (once, twice):
        assert sorted((r.ingest_seq, r.batch_id, r.vin) for r in read_bronze(spark, lake.bronze).collect()) == [
            (0, 3, "A"), (2, 3, "B"), (3, 9, "A"), (4, 9, "B"), (5, 9, "C"), (6, 12, "A"),
        ]
    outcomes = poll_outcomes(
        polls, read_rejected_polls(spark, twice), read_poll_log(spark, twice), read_bronze(spark, twice.bronze)
    )
    assert sorted(tuple(r) for r in outcomes.collect()) == [
        (3, "ok", 3, 1, 0, 2), (5, "http_error", 0, 0, 0, 0), (6, "ok", 0, 0, 0, 0), (9, "ok", 3, 0, 2, 1), (12, "ok", 1, 0, 1, 0),
    ]


def test_a_feed_without_polls_leaves_an_empty_bronze(spark, scratch_dir):
    lake = LakePaths(f"{scratch_dir}/lake")
    for _ in range(2):
        land_polls(spark, _responses(spark, []), lake)
    assert read_bronze(spark, lake.bronze).isEmpty() and read_rejected_polls(spark, lake).isEmpty()
    land_polls(spark, _responses(spark, [(1, 200, '[{"timestamp": 1}]')]), lake)
    assert [r.ingest_seq for r in read_bronze(spark, lake.bronze).collect()] == [0]


def test_rejections_are_kept_and_a_full_target_is_refused(spark, scratch_dir):
    lake = LakePaths(f"{scratch_dir}/lake")
    land_feed_responses(_responses(spark, [(1, 200, '[{"timestamp": 1}]'), (2, None, None)]), lake)
    with pytest.raises(AnalysisException):
        land_feed_responses(_responses(spark, [(3, 500, "")]), lake)
    _responses(spark, [(4, 500, "")]).write.parquet(f"{scratch_dir}/later")
    land_feed_responses(spark.read.parquet(f"{scratch_dir}/later"), lake, mode="append")
    assert sorted(r.response_id for r in spark.read.parquet(f"{lake.root}/rejected_responses").collect()) == [2, 4]


def test_half_a_surrogate_pair_costs_no_message(spark, scratch_dir):
    # Response bodies made up for the test.
    bodies = [
        '[{"vin": "A\\ud83d", "timestamp": 1, "note\\udc00": "x\\ud83dy"}, {"vin": "B", "timestamp": 2, "mood": "\\ud83d\\ude00"}]',
        '[{"vin": "C", "timestamp": 3}]',
    ]
    responses = _responses(spark, [(i, 200, b) for i, b in enumerate(bodies)])
    lake = LakePaths(f"{scratch_dir}/lake")
    assert land_feed_responses(responses, lake).isEmpty()
    assert sorted(r.vin for r in read_bronze(spark, lake.bronze).collect()) == ["A?", "B", "C"]
    assert {(r.field, r.value) for r in spark.read.parquet(lake.undeclared).collect()} == {("note?", "x?y"), ("mood", "\U0001F600")}
    assert {r.field for r in feed.field_census(responses).collect()} == {"vin", "timestamp", "note?", "mood"}


def test_undeclared_fields_keep_their_json_values(spark, scratch_dir):
    # Elements made up for the test: keys of other case, repeated keys, nested values and one without a usable time.
    deep = "[" * 900 + "]" * 900
    body = (
        '[{"vin": "A", "timestamp": 5, "VIN": "b", "n": 1.50, "t": true, "z": null, "o": {"a": [1e3, "q\\"", null], "b": {}}, "l": [],'
        ' "r": 1, "r": "last", "deep": ' + deep + '}, {"timestamp": "junk", "lost": 1}, 7, {"timestamp": 6}]'
    )
    lake = LakePaths(f"{scratch_dir}/lake")
    land_feed_responses(_responses(spark, [(2, 200, body), (3, 200, "[]")]), lake)
    found = {r.field: r.value for r in spark.read.parquet(lake.undeclared).collect()}
    assert json.loads(found.pop("o")) == {"a": [1000.0, 'q"', None], "b": {}}
    assert found == {"VIN": "b", "n": "1.50", "t": "true", "z": None, "l": "[]", "r": "last", "deep": deep}
    assert {r.ingest_seq for r in spark.read.parquet(lake.undeclared).collect()} == {2 << 32}
