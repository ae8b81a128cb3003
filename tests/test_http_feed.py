"""The HTTP feed source, exercised with saved response files (``file`` URLs)."""

from __future__ import annotations

import json
import os

import pytest

from fleetlake.plans.feed import ingest_http_feed
from fleetlake.sources.http_feed import FeedError, check_body, read_http_feed, request_url
from fleetlake.sources.lake import read_bronze

# Made-up messages for the test; the third has an unusable time, the fourth a text speed.
MESSAGES = [
    {"vin": "V1", "timestamp": 1700000000000, "manufacturer": " Acme ", "gearPosition": "3",
     "velocity": 42.5, "wipersState": True, "latitude": 1.5, "longitude": 2.5},
    {"vin": "V2", "timestamp": "1700003600000", "gearPosition": "NEUTRAL", "velocity": 0},
    {"vin": "V3", "timestamp": None, "velocity": 10},
    {"vin": "V4", "timestamp": 1700007200000, "velocity": "12.5", "extra": "ignored"},
]


def _saved(scratch_dir: str, name: str, text: str) -> str:
    path = os.path.join(scratch_dir, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    return "file://" + path


def test_request_url_sets_amount_and_keeps_other_parameters():
    assert request_url("http://feed.example/msgs", 50) == "http://feed.example/msgs?amount=50"
    assert request_url("https://feed.example/m?key=a&amount=3", 7) == "https://feed.example/m?key=a&amount=7"
    assert request_url("file:///data/saved.json", 7) == "file:///data/saved.json"


@pytest.mark.parametrize("body", ['{"vin": "V1"}', "not json", "[1, 2", '"text"'])
def test_check_body_rejects_anything_but_an_array(body):
    with pytest.raises(FeedError):
        check_body(body)


def test_each_request_is_one_response_row(spark, scratch_dir):
    url = _saved(scratch_dir, "feed.json", json.dumps(MESSAGES))
    rows = read_http_feed(spark, url, amount=4, requests=3, first_response_id=10).collect()
    assert sorted(r.response_id for r in rows) == [10, 11, 12]
    assert {r.requested_amount for r in rows} == {4}
    assert all(json.loads(r.body) == MESSAGES for r in rows)


def test_body_that_is_not_an_array_fails_the_read(spark, scratch_dir):
    url = _saved(scratch_dir, "object.json", '{"error": "busy"}')
    with pytest.raises(Exception, match="not an array"):
        read_http_feed(spark, url).collect()


def test_unreachable_feed_fails_the_read(spark, scratch_dir):
    with pytest.raises(Exception):
        read_http_feed(spark, "file://" + os.path.join(scratch_dir, "missing.json")).collect()


def test_polled_messages_land_in_bronze(spark, scratch_dir):
    url = _saved(scratch_dir, "feed.json", json.dumps(MESSAGES))
    bronze_path = os.path.join(scratch_dir, "bronze")
    counts = ingest_http_feed(spark, url, bronze_path, amount=4, requests=2)
    assert counts == {"rows_in": 8, "invalid_timestamp": 2, "rows_out": 6}
    bronze = read_bronze(spark, bronze_path)
    got = sorted((r.vin, r.timestamp, r.velocity, r.hour) for r in bronze.collect())
    assert got == sorted(2 * [("V1", 1700000000000, 42.5, 22), ("V2", 1700003600000, 0.0, 23),
                              ("V4", 1700007200000, 12.5, 0)])
    seqs = [r.ingest_seq for r in bronze.collect()]
    assert len(set(seqs)) == len(seqs)
