"""Test live cover downloads without network access, using local files and a stub service."""

import io
import urllib.error
import urllib.response

import numpy as np
import pytest

from dustjacket.operators.image_encoder import GridImageEncoder
from dustjacket.plans.sql_functions import register_cover_functions
from dustjacket.queries.covers import COVER_URL_SETTING, fetch_covers, fetch_covers_live
from dustjacket.sources.cover_service import FetchResponse, LiveService
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows
from tests.picture_files import png


def make_stub_service(*outcomes) -> tuple[LiveService, list[str]]:
    """Return a stub that replays the given statuses or exceptions, and its requested URL log."""
    requested_urls = []

    def open_url(url, timeout):
        outcome = outcomes[len(requested_urls)]
        requested_urls.append(url)
        if isinstance(outcome, Exception):
            raise outcome
        if outcome != 200:
            raise urllib.error.HTTPError(
                url, outcome, "", {}, io.BytesIO(b"error page")
            )
        return urllib.response.addinfourl(io.BytesIO(b"picture"), {}, url, outcome)

    return LiveService(open_url=open_url, first_pause_seconds=0), requested_urls


@pytest.mark.parametrize(
    ("outcomes", "answer"),
    [
        ([200], FetchResponse(200, b"picture")),
        ([404], FetchResponse(404, b"error page")),
        ([429, TimeoutError(), 200], FetchResponse(200, b"picture")),
        ([500, 503, 503], FetchResponse(503, b"error page")),
        ([urllib.error.URLError(TimeoutError())] * 3, FetchResponse(error="timeout")),
        ([urllib.error.URLError("unknown host")], FetchResponse(error="no_answer")),
    ],
)
def test_retries_only_transient_failures(outcomes, answer):
    service, requested_urls = make_stub_service(*outcomes)
    assert list(service.download_all(["https://covers.example/978 0.jpg"])) == [answer]
    assert requested_urls == ["https://covers.example/978%200.jpg"] * len(outcomes)


def test_rejects_file_urls_by_default():
    service, requested_urls = make_stub_service()
    responses = service.download_all(["file:///covers/1.jpg", "", None])
    assert list(responses) == [FetchResponse(error="bad_url")] * 3
    assert not requested_urls


def test_fetch_returns_full_bodies_and_isolates_failures_per_row(spark, tmp_path):
    sizes = {tmp_path / str(size): size for size in (*range(40), 25 << 20, 26 << 20)}
    for path, size in sizes.items():
        path.write_bytes(bytes(size))
    expected = [(path.as_uri(), size, None) for path, size in sizes.items()]
    expected.append(((tmp_path / "absent").as_uri(), None, "no_answer"))
    urls_df = spark.createDataFrame(
        [row[:1] for row in expected * 2], "image_url string"
    )
    fetched_df = LiveService(tasks=1, schemes=("file",)).fetch(
        urls_df,
        lambda responses_df: responses_df.selectExpr("*", "length(body) AS size"),
    )
    assert "MapInArrow" not in get_executed_plan(fetched_df)
    assert_same_rows(fetched_df.select("image_url", "size", "error"), expected)


def test_live_fetch_reports_every_url_using_configured_template(
    spark, awkward_tables, settings
):
    settings({COVER_URL_SETTING: "unserved-https://covers.example/b/isbn/{isbn}.jpg"})
    logged_rows = collect_rows(fetch_covers(spark, awkward_tables))
    expected = [
        (f"unserved-{url}", n, None, None, None, "bad_url")
        for url, n, *_ in logged_rows
    ]
    assert_same_rows(fetch_covers_live(spark, awkward_tables), expected)


def test_sql_functions_can_download(spark, tmp_path):
    (tmp_path / "it's 1.png").write_bytes(png(np.full((4, 4, 3), 255)))
    encoder = GridImageEncoder(np.ones((48, 2)))
    template = f"{tmp_path.as_uri()}/it's {{isbn}}.png"
    register_cover_functions(spark, LiveService(schemes=("file",)), encoder, template)
    result_df = spark.sql(
        "SELECT isbn, get_image_embedding(get_image_url(isbn)) FROM VALUES '1', '2', '' AS t(isbn)"
    )
    assert_same_rows(result_df, [("1", [24.0, 24.0]), ("2", []), ("", [])])
