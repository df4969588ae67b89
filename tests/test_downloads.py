"""Download tests that run without network access. All URLs and response bodies are synthetic."""

import hashlib
import io
import urllib.error
import urllib.request
import urllib.response
from email import message_from_string

import pytest

from aerotally.sources.downloads import (
    LandingZone,
    HttpResponse,
    fetch_latest_datasets,
    http_get,
    make_live_fetcher,
    make_replay_fetcher,
)
from aerotally.sources.tables import read_table
from tests.support import response, rows


def test_rerun_skips_urls_already_in_landing_zone(spark, data, out):
    recorded_responses = [
        response(1, "first", "good"),
        response(2, "never asked for", "good", minute=1),
        response(3, "busy", "flaky", http_status=503),
        response(4, "", "flaky"),
        response(5, b"\xf1", "garbled"),
    ]
    responses_df = read_table(
        spark, data(api_responses=recorded_responses), "api_responses"
    )
    fetcher = make_replay_fetcher(responses_df)
    assert [LandingZone(spark, out).fetch(responses_df, fetcher) for _ in range(3)] == [
        3,
        1,
        0,
    ]
    assert rows(LandingZone(spark, out).landed(), "url", "body") == [
        ("flaky", b""),
        ("good", b"first"),
    ]
    assert rows(LandingZone(spark, out).failures(), "url", "http_status") == [
        ("flaky", 503),
        ("garbled", 200),
    ]


def test_live_fetcher_overrides_recorded_responses(spark, data, out, tmp_path):
    call_log_path = tmp_path / "calls"

    def fake_get(url, headers):
        with call_log_path.open("a") as log:
            log.write(f"{url}\n")
        previous_attempts = call_log_path.read_text().split().count(url) - 1
        return (
            HttpResponse(404)
            if url == "gone" or (url == "slow" and previous_attempts < 2)
            else HttpResponse(200, "text/csv", url.encode())
        )

    data_dir = data(
        api_responses=[
            response(response_id, None, url)
            for response_id, url in enumerate(["fine", "slow", "gone"])
        ]
    )
    status_df = fetch_latest_datasets(
        spark,
        data_dir,
        out,
        make_live_fetcher(fake_get, connections=2, pause_seconds=0),
    )
    assert sorted(rows(status_df, "url", "requests", "http_status", "body_sha256")) == [
        ("fine", 1, 200, hashlib.sha256(b"fine").hexdigest()),
        ("gone", 14, 404, None),
        ("slow", 3, 200, hashlib.sha256(b"slow").hexdigest()),
    ]
    assert len(call_log_path.read_text().split()) == 18
    assert spark.read.parquet(f"{out}/failures").count() == 16


def test_sends_per_request_query_parameters_and_headers(spark, out):
    def fake_get(url, headers):
        return HttpResponse(200, headers.get("Accept"), url.encode())

    json_headers = {"Accept": "application/json"}
    csv_headers = {"Accept": "text/csv"}
    manifest_rows = [
        ("u?a=1", "one", {"q": "x y&", "lang": "en"}, json_headers),
        ("u", "two", None, csv_headers),
        ("u", "two", {}, None),
    ]
    schema = "url string, dataset string, parameters map<string, string>, headers map<string, string>"
    manifest_df = spark.createDataFrame(manifest_rows * 2, schema)
    landing_zone = LandingZone(spark, out)
    assert [
        landing_zone.fetch(manifest_df, make_live_fetcher(fake_get, connections=1))
        for _ in range(2)
    ] == [3, 0]
    assert rows(
        landing_zone.landed().dropna(subset=["fetched_at", "response_id"]),
        "dataset",
        "body",
        "content_type",
    ) == [
        ("one", b"u?a=1&lang=en&q=x+y%26", "application/json"),
        ("two", b"u", "text/csv"),
        ("two", b"u", None),
    ]


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (None, HttpResponse(200, "text/csv", b"a,b")),
        (urllib.error.HTTPError("", 429, "", None, None), HttpResponse(429)),
        (TimeoutError(), HttpResponse()),
    ],
)
def test_http_get_returns_response_on_success_and_error(monkeypatch, failure, expected):
    def fake_urlopen(request, timeout):
        assert request.get_header("Accept") == "text/csv"
        if failure:
            raise failure
        headers = message_from_string("Content-Type: text/csv; charset=utf-8")
        return urllib.response.addinfourl(
            io.BytesIO(b"a,b"), headers, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert (
        http_get("https://example.invalid/cube.csv", {"Accept": "text/csv"}) == expected
    )


def test_http_get_rejects_local_file_urls(tmp_path):
    (tmp_path / "private").write_text("made-up secret")
    assert http_get((tmp_path / "private").as_uri()) == HttpResponse()
