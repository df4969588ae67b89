"""Download the datasets in a manifest on the executors and detect which ones changed."""

from __future__ import annotations

import http.client
import itertools
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    length,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    max_by,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerotally.functions.amounts import or_zero
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import checkpoint, scratch
from aerotally.operators.numbering import add_row_numbers
from aerotally.operators.reshape import add_missing_columns
from aerotally.session import resolve_output_dir, register_pickle_by_value
from aerotally.sources.bodies import (
    HTTP_OK,
    is_ok_with_content_type,
    body_is_utf8,
    is_status_ok,
)
from aerotally.sources.files import write_table
from aerotally.sources.tables import read_table
from aerotally.sources.versioned import VersionedTable

# Optional manifest columns, in addition to the required ``url``.
MANIFEST_OPTIONS = {
    "dataset": "string",
    "parameters": "map<string, string>",
    "headers": "map<string, string>",
}
# The same URL with different headers is a distinct request. Headers may hold credentials, so only a hash is stored.
REQUEST_KEY = ["url", "headers_hash"]
RESPONSE_SCHEMA = """
    url string, headers_hash bigint, request_no bigint, response_id bigint, dataset string, fetched_at timestamp_ntz,
    http_status int, content_type string, body binary"""

# A fetcher takes the pending requests (request key, ``dataset``, ``headers`` as JSON and the number of ``requests``
# made so far) and the maximum number of attempts for this run. It returns one response per attempt.
Fetcher = Callable[[DataFrame, int], DataFrame]

# Maximum attempts per URL in each run against a live service. The schedule is finite, or retries might never end.
LIVE_ATTEMPTS_PER_RUN = (2, 4, 8)
# Replayed requests are free, so attempts grow by this factor per run and even a long outage takes few runs.
REPLAY_GROWTH_FACTOR = 64
MAX_BACKOFF_SECONDS = 60

register_pickle_by_value(__name__)


class HttpResponse(NamedTuple):
    """The result of one HTTP request. All fields are None after a timeout or connection error."""

    http_status: int | None = None
    content_type: str | None = None
    body: bytes | None = None

    def succeeded(self) -> bool:
        if self.http_status != HTTP_OK or self.body is None:
            return False
        try:
            self.body.decode("utf-8")
        except UnicodeDecodeError:
            return False
        return True


def succeeded() -> Column:
    """Return true for an HTTP 200 response with a valid UTF-8 body. The content is not validated further."""
    return is_status_ok() & body_is_utf8()


def http_get(
    url: str, headers: Mapping[str, str] | None = None, timeout_seconds: float = 120
) -> HttpResponse:
    """Send one GET request. Errors are returned as responses so that they do not fail the Spark task."""
    if not url.lower().startswith(("http://", "https://")):
        return HttpResponse()
    try:
        request = urllib.request.Request(url, headers=dict(headers or {}))
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            return HttpResponse(
                response.status, response.headers.get_content_type(), response.read()
            )
    except urllib.error.HTTPError as error:
        return HttpResponse(error.code)
    except (OSError, ValueError, http.client.HTTPException):
        return HttpResponse()


def make_live_fetcher(
    send_request: Callable[[str, Mapping[str, str]], HttpResponse] = http_get,
    connections: int = 16,
    pause_seconds: float = 1,
) -> Fetcher:
    """Build a fetcher that sends requests from ``connections`` tasks and retries with exponential backoff."""

    def fetch(pending: DataFrame, max_attempts: int) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(RESPONSE_SCHEMA))

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for request in itertools.chain.from_iterable(
                batch.to_pylist() for batch in batches
            ):
                for attempt in range(max_attempts):
                    if attempt:
                        time.sleep(
                            min(pause_seconds * 2 ** (attempt - 1), MAX_BACKOFF_SECONDS)
                        )
                    metadata = {
                        "request_no": request["requests"] + attempt + 1,
                        "fetched_at": datetime.now(timezone.utc),
                    }
                    response = send_request(
                        request["url"], json.loads(request["headers"])
                    )
                    yield pa.RecordBatch.from_pylist(
                        [request | metadata | response._asdict()], schema
                    )
                    if response.succeeded():
                        break

        responses = pending.repartition(connections, "url").mapInArrow(
            fetch_partition, RESPONSE_SCHEMA
        )
        return responses.withColumn("response_id", xxhash64(*REQUEST_KEY, "request_no"))

    return fetch


def make_replay_fetcher(responses: DataFrame, until_success: bool = True) -> Fetcher:
    """Build a fetcher that replays each URL's recorded responses in fetch order.

    Replay stops after a URL's first success, or after its last response if ``until_success`` is false.
    """
    sort_columns = ["url", "fetched_at", "response_id"]
    position = col("place")
    first = col("first")
    last = col("last")
    numbered = add_row_numbers(
        responses.select(
            *sort_columns, (lit(until_success) & succeeded()).alias("ends")
        ),
        sort_columns,
        "place",
    )
    bounds = numbered.groupBy("url").agg(
        F.min(position).alias("first"), F.min(when(col("ends"), position)).alias("last")
    )
    replayable = lookup(numbered, bounds, "url").where(
        last.isNull() | (position <= last)
    )
    replay_index = replayable.select(
        "url", (position - first + 1).alias("request_no"), "response_id"
    )

    def fetch(pending: DataFrame, max_attempts: int) -> DataFrame:
        requested = lookup(
            replay_index, pending.select(*REQUEST_KEY, "requests"), "url"
        )
        next_attempts = requested.where(
            (col("request_no") - col("requests")).between(1, max_attempts)
        )
        payloads = responses.select(
            "response_id",
            "dataset",
            "fetched_at",
            "http_status",
            "content_type",
            "body",
        )
        return lookup(payloads, next_attempts.drop("requests"), "response_id")

    return fetch


def iter_replay_attempts() -> Iterator[int]:
    """Yield the maximum attempts per URL for each successive replay run."""
    return (REPLAY_GROWTH_FACTOR**run for run in itertools.count())


def build_requests(manifest: DataFrame) -> DataFrame:
    """Return a manifest's distinct requests, with query parameters sorted by name and appended to the URL."""

    def get_sorted_entries(column_name: str) -> Column:
        return sort_array(
            map_entries(map_filter(column_name, lambda _, value: value.isNotNull()))
        )

    def encode_parameter(entry: Column) -> Column:
        return concat(url_encode(entry["key"]), lit("="), url_encode(entry["value"]))

    query = array_join(
        transform(get_sorted_entries("parameters"), encode_parameter), "&"
    )
    separator = when(col("url").contains("?"), "&").otherwise("?")
    url = when(query != "", concat("url", separator, query)).otherwise(col("url"))
    headers = coalesce(
        to_json(map_from_entries(get_sorted_entries("headers"))), lit("{}")
    )
    normalized = add_missing_columns(manifest, MANIFEST_OPTIONS).where(
        col("url").isNotNull()
    )
    requests = normalized.groupBy(url.alias("url"), headers.alias("headers")).agg(
        F.min("dataset").alias("dataset")
    )
    return requests.withColumn("headers_hash", xxhash64("headers"))


class LandingZone:
    """Storage for raw downloads and their request log.

    Each run commits its request log and successful response bodies atomically, so they stay consistent after a
    crash. Bodies are stored in Parquet, since one file per body would create millions of small files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, f"{RESPONSE_SCHEMA}, landed boolean, run int", "run"
        )

    def landed(self) -> DataFrame:
        """Return the successful responses, each with its dataset and fetch time."""
        return self._table.read().where("landed").drop("landed")

    def failures(self) -> DataFrame:
        """Return every failed request with its URL and HTTP status."""
        return (
            self._table.read()
            .where(~col("landed"))
            .select("run", "url", "request_no", "http_status")
        )

    def fetch_all(
        self,
        manifest: DataFrame,
        service: Fetcher,
        retry_schedule: Iterable[int],
        again: bool = False,
    ) -> None:
        """Call :meth:`fetch` with each attempt limit in ``retry_schedule``, stopping once a run makes no requests."""
        for max_attempts in retry_schedule:
            with scratch(manifest.sparkSession):
                if not self.fetch(manifest, service, max_attempts, again):
                    return

    def fetch(
        self,
        manifest: DataFrame,
        service: Fetcher,
        max_attempts: int = 1,
        again: bool = False,
    ) -> int:
        """Fetch the manifest entries that have not succeeded yet, or refresh all of them if ``again`` is true.

        The manifest has a ``url`` column and any of :data:`MANIFEST_OPTIONS`. Returns the number of requests made.
        """
        by_request_key = self._table.read().groupBy(REQUEST_KEY)
        history = by_request_key.agg(
            count("*").alias("requests"), bool_or("landed").alias("landed")
        )
        pending = (
            build_requests(manifest)
            .join(history, REQUEST_KEY, "left")
            .where(lit(again) | ~col("landed").eqNullSafe(True))
        )
        responses = service(
            pending.select(
                *REQUEST_KEY,
                "dataset",
                "headers",
                or_zero("requests").alias("requests"),
            ),
            max_attempts,
        )
        run_log = responses.withColumn("landed", succeeded()).withColumn(
            "body", when(col("landed"), col("body"))
        )
        metrics = Observation()
        self._table.put_partition(
            len(self._table.partitions()),
            run_log.observe(metrics, count("*").alias("requests")),
        )
        return metrics.get["requests"]

    def status(self) -> DataFrame:
        """Return each URL's request count, plus the outcome, body size and SHA-256 digest of its last response."""
        response_summary = struct(
            "response_id",
            "http_status",
            "landed",
            length("body").cast("bigint").alias("body_bytes"),
            sha2("body", 256).alias("body_sha256"),
        )
        request_log = self._table.read().select(
            "url", "request_no", response_summary.alias("last")
        )
        summary = request_log.groupBy("url").agg(
            count("*").alias("requests"), max_by("last", "request_no").alias("last")
        )
        return summary.select("url", "requests", "last.*")


def fetch_latest_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Fetcher | None = None,
) -> DataFrame:
    """Download every known URL into ``landing``, rejecting invalid responses and resuming after failures.

    Without a ``service``, recorded responses are replayed until each URL succeeds or has no responses left.
    Failed requests are written to ``failures``. Returns the status of each URL.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    responses = read_table(spark, data_dir, "api_responses")
    landing = LandingZone(spark, f"{output_dir}/landing")
    with scratch(spark):
        retry_schedule = LIVE_ATTEMPTS_PER_RUN if service else iter_replay_attempts()
        landing.fetch_all(
            responses, service or make_replay_fetcher(responses), retry_schedule
        )
    write_table(landing.failures(), f"{output_dir}/failures")
    return landing.status()


def detect_changed_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid download for each URL and whether it differs from the previous valid one.

    An unchanged snapshot needs no reload. ``failing`` flags URLs whose most recent response was invalid. Bodies
    are hashed to SHA-256 digests during the scan, so they are never shuffled.
    """
    is_valid = is_ok_with_content_type("text/csv", "application/json") & (
        length("body") > 0
    )
    digest = when(is_valid, sha2("body", 256)).alias("digest")
    sort_key = struct("fetched_at", "response_id").alias("turn")
    responses = checkpoint(
        read_table(spark, data_dir, "api_responses").select("url", sort_key, digest)
    )
    versions = responses.groupBy("url", "digest").agg(
        count("digest").alias("seen"), F.max("turn").alias("turn")
    )
    totals = versions.groupBy("url").agg(
        F.sum("seen").alias("good_responses"),
        count("digest").alias("versions"),
        F.max("turn").alias("last_turn"),
    )
    recency_rank = row_number().over(Window.partitionBy("url").orderBy(desc("turn")))
    latest_two = (
        responses.where(col("digest").isNotNull())
        .withColumn("recency", recency_rank)
        .where("recency <= 2")
    )
    latest = latest_two.groupBy("url").agg(
        F.max("turn").alias("turn"),
        ((count("*") == 1) | (F.min("digest") != F.max("digest"))).alias("changed"),
    )
    return latest.join(totals, "url").select(
        "url",
        "turn.response_id",
        "turn.fetched_at",
        "good_responses",
        "versions",
        "changed",
        (col("turn") != col("last_turn")).alias("failing"),
    )
