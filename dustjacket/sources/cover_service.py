"""Cover image sources: the live HTTP service and a replayable log of its responses."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from http.client import HTTPException
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, when
from pyspark.sql.pandas.types import from_arrow_schema

from dustjacket.operators.joins import bloom_semi_join, filter_by_ids
from dustjacket.operators.ranking import last_per_key
from dustjacket.sources.scratch import materialize

RESPONSE_ORDER = ("fetched_at", "response_id")
HTTP_TOO_MANY_REQUESTS = 429
MIN_SERVER_ERROR_STATUS = 500

_BYTES_PER_BATCH = 32 << 20
_RESPONSE_SCHEMA = pa.schema(
    {
        "image_url": pa.string(),
        "http_status": pa.int32(),
        "body": pa.binary(),
        "error": pa.string(),
    }
)

Transform = Callable[[DataFrame], DataFrame]


class CoverSource(Protocol):
    def fetch(self, urls: DataFrame, transform: Transform | None = None) -> DataFrame:
        """Return one row per distinct ``image_url``, with ``http_status``, ``body`` and ``error``.

        ``error`` is null whenever a body is present, regardless of status. ``transform`` adds
        columns row by row. If given, it runs before any shuffle of the responses and ``body`` is
        then dropped, so the derived columns are shuffled instead of the raw bytes.
        """


@dataclass(frozen=True)
class ResponseLog:
    """Replays the latest logged response for each URL, so jobs can be rerun offline.

    If the latest response is a failure, there is no fallback to an older image. ``is_settled``
    means the log contains only the latest responses, possibly with duplicates. If ``may_repeat``
    is false, URLs are unique and the deduplication shuffle is skipped.
    """

    responses: DataFrame
    is_settled: bool = False
    may_repeat: bool = True

    def excerpt(self, urls: DataFrame) -> "ResponseLog":
        """Materialize all responses for these URLs, plus Bloom filter false positives, in one scan.

        ``fetch`` scans the log twice and ranks all of it, so call this first when the URLs are a
        small fraction of the log. For a large fraction, copying bodies costs more than it saves.
        """
        responses = bloom_semi_join(self.responses, urls, "image_url")
        return replace(self, responses=materialize(responses, "excerpt"))

    def locate(self, urls: DataFrame) -> DataFrame:
        """Add ``latest_response_id`` and ``n_responses`` to distinct URLs; null if never fetched.

        Jobs that already materialize their URLs should materialize this result. ``narrowed_to``
        and ``fetch`` on the same log reuse it, skipping their own lookup and materialization.
        """
        latest_ids = self._winners().withColumnRenamed(
            "response_id", "latest_response_id"
        )
        return urls.join(latest_ids, "image_url", "left")

    def narrowed_to(self, urls: DataFrame) -> "ResponseLog":
        """Return a log of the latest responses for these URLs, with nulls for unfetched URLs."""
        if "latest_response_id" not in urls.columns:
            distinct_urls = urls.select("image_url").dropna().distinct()
            urls = materialize(
                self.locate(distinct_urls).drop("n_responses"), "winners"
            )
        latest_ids = urls.select(
            "image_url", col("latest_response_id").alias("response_id")
        )
        unfetched = latest_ids.where(isnull("response_id")).select("image_url")
        matched = filter_by_ids(self.responses, latest_ids.dropna(), "response_id")
        return ResponseLog(
            matched.unionByName(unfetched, allowMissingColumns=True), is_settled=True
        )

    def latest(self, transform: Transform | None = None) -> DataFrame:
        """Return the latest response for every URL in the log, in the same format as ``fetch``."""
        responses = self.responses.select(
            "image_url", "response_id", "http_status", "body"
        )
        if not self.is_settled:
            responses = filter_by_ids(responses, self._winners(), "response_id")
        responses = responses.withColumn("error", when(isnull("body"), "no_answer"))
        responses = transform(responses).drop("body") if transform else responses
        return responses.dropDuplicates(["image_url"]) if self.may_repeat else responses

    def fetch(self, urls: DataFrame, transform: Transform | None = None) -> DataFrame:
        """See ``CoverSource.fetch``. Also adds ``response_id``, null for URLs never fetched."""
        return self.narrowed_to(urls).latest(transform)

    def _winners(self) -> DataFrame:
        """Return the latest response ID and response count per URL, without reading ``body``."""
        metadata = self.responses.select("image_url", *RESPONSE_ORDER)
        latest_ids = last_per_key(
            metadata, ["image_url"], RESPONSE_ORDER, n_responses=count("*")
        )
        return latest_ids.drop("fetched_at")


class FetchResponse(NamedTuple):
    http_status: int | None = None
    body: bytes | None = None
    error: str | None = None


@dataclass(frozen=True)
class LiveService:
    """Downloads cover images over HTTP on the executors.

    Concurrency is limited to ``tasks * connections_per_task`` requests. Timeouts, throttling and
    server errors are retried with exponential backoff. A retried Spark task repeats its requests,
    so materialize the result before reusing it.
    """

    tasks: int | None = None
    connections_per_task: int = 8
    timeout_seconds: float = 20
    attempts: int = 3
    first_pause_seconds: float = 1
    schemes: tuple[str, ...] = ("http", "https")
    open_url: Callable = urllib.request.urlopen

    def fetch(self, urls: DataFrame, transform: Transform | None = None) -> DataFrame:
        """See ``CoverSource.fetch``.

        Downloads are materialized before ``transform`` runs, so retrying it does not repeat them.
        """
        num_partitions = self.tasks or urls.sparkSession.sparkContext.defaultParallelism
        partitioned_urls = (
            urls.select("image_url")
            .dropna()
            .distinct()
            .repartition(num_partitions, "image_url")
        )
        responses = partitioned_urls.mapInArrow(
            self._fetch_batches, from_arrow_schema(_RESPONSE_SCHEMA)
        )
        return (
            transform(materialize(responses, "downloads")).drop("body")
            if transform
            else responses
        )

    def download_all(self, urls: Iterable[str | None]) -> Iterator[FetchResponse]:
        """Download URLs concurrently within a task, yielding responses in input order.

        The number of pending downloads is bounded to limit memory use.
        """
        with ThreadPoolExecutor(self.connections_per_task) as pool:
            pending = deque()
            for url in urls:
                pending.append(pool.submit(self._download, url))
                if len(pending) == 4 * self.connections_per_task:
                    yield pending.popleft().result()
            yield from (future.result() for future in pending)

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = batch["image_url"].to_pylist()
            rows = []
            buffered_bytes = 0
            for url, response in zip(urls, self.download_all(urls)):
                rows.append({"image_url": url, **response._asdict()})
                buffered_bytes += len(response.body or b"")
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RESPONSE_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RESPONSE_SCHEMA)

    def _download(self, url: str | None) -> FetchResponse:
        if not url or url.partition(":")[0].lower() not in self.schemes:
            return FetchResponse(error="bad_url")
        response = self._request(url)
        for retry in range(self.attempts - 1):
            status = response.http_status or 0
            if (
                response.error != "timeout"
                and status != HTTP_TOO_MANY_REQUESTS
                and status < MIN_SERVER_ERROR_STATUS
            ):
                break
            time.sleep(self.first_pause_seconds * 2**retry)
            response = self._request(url)
        return response

    def _request(self, url: str) -> FetchResponse:
        # ISBNs are not normalized and may contain spaces or other characters invalid in a URL.
        encoded_url = urllib.parse.quote(url, safe=":/?&=%@+,")
        try:
            try:
                response = self.open_url(encoded_url, timeout=self.timeout_seconds)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return FetchResponse(response.status, response.read())
        except (OSError, HTTPException, ValueError) as exc:
            timed_out = isinstance(getattr(exc, "reason", exc), TimeoutError)
            return FetchResponse(error="timeout" if timed_out else "no_answer")
