"""The upstream HTTP feed as a Spark table source.

The feed answers ``GET <url>?amount=N`` with a JSON array of up to ``N``
messages.  ``read_http_feed`` makes ``requests`` such calls to each of one or
more feed URLs (a feed split over several endpoints is polled in one read), one
call per input partition, so several executors poll the feed at once, and
returns one row per response in the layout of the stored feed responses::

    response_id, requested_amount, requested_at, http_status, content_type, body

A request that fails (HTTP error status, timeout, refused connection) or whose
body is not a JSON array fails the read, so a broken batch never lands as a
partial one.  Only the fetch and that check run in Python; turning bodies into
message rows is done by ``fleetlake.sources.feed``.

``read_http_feed_stream`` polls the feed for as long as the stream runs, with the same
calls for every micro-batch.  Its offset is the time of the poll, which also numbers the
responses.  A repeated micro-batch polls anew, so the answers belong in a file sink before
anything is derived from them.  A stream outlives failed requests; each is a row with its
status (null if there was no answer) instead.

The source's classes are sent to the Python workers by value, so the workers
need not be able to import ``fleetlake``.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from fleetlake.session import shared_dir
from fleetlake.sources import feed

FORMAT_NAME = "fleet_http_feed"
DEFAULT_AMOUNT = 10_000
DEFAULT_TIMEOUT_SECONDS = 15.0
# A poll's responses are numbered from its time in milliseconds times this.
MOST_CALLS_PER_POLL = 100_000

RESPONSE_SCHEMA = (
    "response_id bigint, requested_amount int, requested_at timestamp, "
    "http_status int, content_type string, body string"
)


class FeedError(RuntimeError):
    """The feed answered with something other than a JSON array of messages."""


def request_url(url: str, amount: int) -> str:
    """``url`` with the ``amount`` query parameter set, other parameters kept.

    Only ``http`` and ``https`` URLs get the parameter; a ``file`` URL names a
    saved response that is read as it is, which allows dry runs without the feed.
    """
    parts = urllib.parse.urlsplit(url)
    if parts.scheme not in ("http", "https"):
        return url
    query = [(k, v) for k, v in urllib.parse.parse_qsl(parts.query) if k != "amount"]
    query.append(("amount", str(amount)))
    return urllib.parse.urlunsplit(parts._replace(query=urllib.parse.urlencode(query)))


def check_body(body: str) -> None:
    """Raise ``FeedError`` unless ``body`` is a JSON array."""
    try:
        value = json.loads(body)
    except ValueError as exc:
        raise FeedError(f"feed body is not JSON: {exc}") from None
    if not isinstance(value, list):
        raise FeedError(f"feed body is a JSON {type(value).__name__}, not an array")


def request(url: str, amount: int, timeout: float) -> tuple[int, str | None, str]:
    """One request: ``(status, content_type, body)``; raises on any HTTP error status.

    ``urlopen`` raises ``HTTPError`` for 4xx and 5xx answers and ``URLError``
    for timeouts and refused connections.
    """
    with urllib.request.urlopen(request_url(url, amount), timeout=timeout) as resp:
        status = getattr(resp, "status", None) or 200
        if status >= 400:
            raise FeedError(f"feed answered HTTP {status}")
        content_type = resp.headers.get("Content-Type") if resp.headers else None
        charset = resp.headers.get_content_charset() if resp.headers else None
        return status, content_type, resp.read().decode(charset or "utf-8")


def fetch(url: str, amount: int, timeout: float) -> tuple[int, str | None, str]:
    """One request whose body must be a JSON array."""
    status, content_type, body = request(url, amount, timeout)
    check_body(body)
    return status, content_type, body


def attempt(url: str, amount: int, timeout: float) -> tuple[int | None, str | None, str | None]:
    """One request that may fail: the status is null without an answer, the body without readable text."""
    try:
        return request(url, amount, timeout)
    except urllib.error.HTTPError as error:
        return error.code, error.headers.get("Content-Type") if error.headers else None, None
    except (OSError, http.client.HTTPException):
        return None, None, None
    except (UnicodeDecodeError, LookupError):
        return 200, None, None


class _Request(InputPartition):
    def __init__(self, response_id: int, url: str):
        super().__init__(response_id)
        self.response_id = response_id
        self.url = url


class _Calls:
    """The calls of one poll, as the source's options state them."""

    def __init__(self, options: dict[str, str]):
        options = {key.lower(): value for key, value in options.items()}
        urls = options.get("urls") or options.get("url")
        if not urls:
            raise ValueError("the feed source needs a 'url' option (or 'urls', one per line)")
        self.urls = [line.strip() for line in urls.splitlines() if line.strip()]
        self.amount = int(options.get("amount", DEFAULT_AMOUNT))
        self.requests = int(options.get("requests", 1))
        self.first_id = int(options.get("firstresponseid", 0))
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT_SECONDS))
        if self.amount <= 0 or self.requests <= 0:
            raise ValueError("'amount' and 'requests' must be positive")

    def numbered_from(self, first_id: int) -> list[InputPartition]:
        calls = [url for url in self.urls for _ in range(self.requests)]
        return [_Request(first_id + i, url) for i, url in enumerate(calls)]

    def response(self, call: _Request, get) -> tuple:
        requested_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return (call.response_id, self.amount, requested_at, *get(call.url, self.amount, self.timeout))


class _FeedReader(DataSourceReader):
    def __init__(self, calls: _Calls):
        self.calls = calls

    def partitions(self) -> list[InputPartition]:
        return self.calls.numbered_from(self.calls.first_id)

    def read(self, partition: _Request) -> Iterator[tuple]:
        yield self.calls.response(partition, fetch)


class _FeedStreamReader(DataSourceStreamReader):
    def __init__(self, calls: _Calls):
        if len(calls.urls) * calls.requests > MOST_CALLS_PER_POLL:
            raise ValueError(f"a stream makes at most {MOST_CALLS_PER_POLL} requests a poll")
        self.calls = calls

    def initialOffset(self) -> dict:
        return {"polled_at": 0}

    def latestOffset(self) -> dict:
        return {"polled_at": time.time_ns() // 1_000_000}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.calls.numbered_from(end["polled_at"] * MOST_CALLS_PER_POLL)

    def read(self, partition: _Request) -> Iterator[tuple]:
        yield self.calls.response(partition, attempt)


class FeedDataSource(DataSource):
    """``spark.read.format("fleet_http_feed")`` with options ``url`` (or ``urls``,
    one per line), ``amount``, ``requests`` (per URL), ``firstResponseId`` and
    ``timeout`` (seconds)."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _FeedReader(_Calls(dict(self.options)))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _FeedStreamReader(_Calls(dict(self.options)))


def _with_feed(spark: SparkSession, reader, url: str | Sequence[str], **options):
    """A batch or stream reader set to the feed source."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FeedDataSource)
    return reader.format(FORMAT_NAME).options(urls=url if isinstance(url, str) else "\n".join(url), **options)


def read_http_feed(
    spark: SparkSession,
    url: str | Sequence[str],
    amount: int = DEFAULT_AMOUNT,
    requests: int = 1,
    first_response_id: int = 0,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Responses of ``requests`` parallel calls per feed URL of ``amount`` messages each."""
    options = {"amount": amount, "requests": requests, "timeout": timeout, "firstResponseId": first_response_id}
    return _with_feed(spark, spark.read, url, **options).load()


def read_http_feed_stream(
    spark: SparkSession,
    url: str | Sequence[str],
    amount: int = DEFAULT_AMOUNT,
    requests: int = 1,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
) -> DataFrame:
    """A stream that makes the calls of ``read_http_feed`` for every micro-batch."""
    return _with_feed(spark, spark.readStream, url, amount=amount, requests=requests, timeout=timeout).load()


def http_feed_messages(spark: SparkSession, url: str | Sequence[str], **options) -> DataFrame:
    """Raw message rows from the live feed, ready for ``land_messages``.

    The responses are fetched once and kept (``checkpoint``) before parsing, so
    a retried task never polls the feed a second time for different messages.
    """
    shared_dir(spark)
    responses = read_http_feed(spark, url, **options).checkpoint(eager=True)
    return feed.messages_from_responses(feed.parse_responses(responses))
