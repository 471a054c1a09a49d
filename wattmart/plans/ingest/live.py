"""Fetch both feeds from the remote API, requesting pages in parallel on the executors."""

import os
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wattmart.errors import FetchError
from wattmart.functions.text import REDACTED
from wattmart.operators.reshape import union_all
from wattmart.plans.ingest.extracts import (
    extract_records,
    pivot_records_to_feed,
    with_record_numbers,
)
from wattmart.plans.ingest.raw import FEEDS, load_raw
from wattmart.plans.workspace import Run, Workspace
from wattmart.schema import to_arrow_schema, to_ddl
from wattmart.sources.inputs import INPUT_SCHEMAS
from wattmart.sources.pages import MAX_ATTEMPTS, parse_responses
from wattmart.sources.service import Client, FeedRequest
from wattmart.sources.tables import Table, TableSpec

API_KEY_VARIABLE = "WATTMART_API_KEY"

# The study's default request filters for both feeds. Listing the states excludes national totals.
STATES = tuple(first + second for first in "QXZ" for second in "ABCDEFGHIJKLMNOPQ")
FIRST_MONTH, LAST_MONTH = "2023-01", "2025-10"

# Responses are saved in batches of this many pages, so an interruption loses at most one batch.
PAGES_PER_BATCH = 1_000

# The measures of each feed, using the API's field names.
MEASURES = {
    "retail": ("customers", "price", "revenue", "sales"),
    "operations": (
        "consumption-for-eg",
        "consumption-for-eg-btu",
        "cost",
        "generation",
        "total-consumption",
        "total-consumption-btu",
    ),
}

_RESPONSE_COLUMNS = INPUT_SCHEMAS["feed_pages"]
_RESPONSE_LOG_COLUMNS = {
    **_RESPONSE_COLUMNS,
    "is_usable": "boolean",
    "n_records": "bigint",
    "declared_total": "bigint",
}


def build_feed_request(
    feed: str,
    url: str,
    states: Sequence[str],
    start: str,
    end: str,
    statewide: bool = False,
) -> FeedRequest:
    """Build a request for all of a feed's measures in the given states."""
    if not states:
        raise FetchError(
            "name the states to fetch; without any, the service would also send regional totals"
        )
    source = FEEDS[feed]
    _, *key_columns = source.table.key
    sort_by = key_columns if statewide else [*key_columns, "areaid"]
    return FeedRequest(
        feed, url, MEASURES[feed], {source.state: states}, start, end, sort_by
    )


class FeedPull:
    """A single feed extraction that appends all responses, including failures, to ``log``."""

    def __init__(
        self, log: Table, pull_id: int, request: FeedRequest, client: Client
    ) -> None:
        self.log = log
        self.pull_id = pull_id
        self.request = request
        self.client = client

    def responses(self) -> DataFrame:
        """Return the responses logged so far for this pull."""
        return (
            self.log.read()
            .filter(F.col("pull_id") == self.pull_id)
            .select(*_RESPONSE_COLUMNS)
        )

    def complete(self, pages_per_batch: int = PAGES_PER_BATCH) -> None:
        """Fetch the first page to get the total record count, then all remaining pages missing from the log."""
        page_size = self.request.page_size
        progress = self._land(range(0, page_size, page_size))
        total = progress.total or 0
        for start in range(page_size, total, page_size * pages_per_batch):
            if progress.first_empty is not None:
                break
            progress = self._land(
                range(start, min(start + page_size * pages_per_batch, total), page_size)
            )

    def _land(self, offsets: range) -> Row:
        progress = self._progress(offsets)
        if missing := sorted(set(offsets) - set(progress.landed)):
            self.log.append(parse_responses(self._fetch(missing, progress.last_id)))
            progress = self._progress(offsets)
        end = offsets.stop if progress.first_empty is None else progress.first_empty
        if failed := sorted(
            set(range(offsets.start, end, offsets.step)) - set(progress.landed)
        ):
            raise FetchError(
                f"{len(failed)} {self.request.feed} pages went unanswered, from offset {failed[0]} on"
            )
        return progress

    def _progress(self, offsets: range) -> Row:
        """Summarize the log for one batch of offsets without reading response bodies."""
        log_df = self.log.read()
        in_batch = (
            log_df.is_usable
            & (log_df.pull_id == self.pull_id)
            & log_df.page_offset.between(offsets[0], offsets[-1])
        )
        return log_df.agg(
            F.collect_set(F.when(in_batch, log_df.page_offset)).alias("landed"),
            F.min(F.when(in_batch & (log_df.n_records == 0), log_df.page_offset)).alias(
                "first_empty"
            ),
            F.min_by("declared_total", F.when(in_batch, log_df.response_id)).alias(
                "total"
            ),
            F.zeroifnull(F.max("response_id")).alias("last_id"),
        ).first()

    def _fetch(self, offsets: list[int], last_id: int) -> DataFrame:
        request = self.request
        client = self.client
        schema = to_arrow_schema(_RESPONSE_COLUMNS)
        pull_metadata = {"pull_id": self.pull_id, "feed": request.feed}

        def request_pages(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in batch.column(0).to_pylist():
                    attempts = enumerate(
                        client.attempts(request, offsets[index]),
                        last_id + index * MAX_ATTEMPTS + 1,
                    )
                    responses = [
                        {**pull_metadata, **attempt, "response_id": response_id}
                        for response_id, attempt in attempts
                    ]
                    yield pa.RecordBatch.from_pylist(responses, schema)

        page_indices = self.log.spark.range(
            len(offsets), numPartitions=min(len(offsets), client.connections)
        )
        return page_indices.mapInArrow(request_pages, to_ddl(_RESPONSE_COLUMNS))


def fetch_feed(
    space: Workspace, request: FeedRequest, client: Client, load: bool, statewide: bool
) -> DataFrame:
    """Fetch a feed into its snapshot table and return the records; if ``load`` is set, also load its raw table.

    The pull ID is derived from the run ID and the request, so a rerun fetches only the missing pages.
    """
    feed = request.feed
    redacted_url = request.address(0, REDACTED)
    pull_id = zlib.crc32(f"{space.run.run_id} {redacted_url}".encode())
    pull = FeedPull(
        space.table(TableSpec(f"raw/live_{feed}_responses", _RESPONSE_LOG_COLUMNS)),
        pull_id,
        request,
        client,
    )
    pull.complete()
    snapshot = extract_records(
        space, pull.responses(), feed, request.page_size, f"raw/live_{feed}_extract"
    )
    records = snapshot.filter(F.col("pull_id") == pull_id)
    if load and not records.isEmpty():
        feed_df = pivot_records_to_feed(
            with_record_numbers(space, records, feed, "live"), FEEDS[feed]
        )
        load_raw(
            space,
            FEEDS[feed],
            FEEDS[feed].with_areas(feed_df, statewide),
            redacted_url,
            statewide=statewide,
        )
    return records


def fetch_live_feed(
    spark: SparkSession,
    source_dir: str,
    run: Run | None = None,
    *,
    retail_url: str,
    operations_url: str,
    states: Sequence[str] = STATES,
    start: str = FIRST_MONTH,
    end: str = LAST_MONTH,
    statewide: bool = False,
    load: bool = False,
    client: Client | None = None,
) -> DataFrame:
    """Fetch both feeds from the remote API for the given states and month range, resuming an interrupted run.

    Set ``statewide`` if the API reports no service areas, and ``load`` to overwrite the raw tables with the
    fetched records. If no ``client`` is given, the API key is read from the ``WATTMART_API_KEY`` environment variable.
    """
    if client is None and API_KEY_VARIABLE not in os.environ:
        raise FetchError(f"set {API_KEY_VARIABLE} to the service's access key")
    space, client = Workspace(spark, source_dir, run), client or Client(
        os.environ[API_KEY_VARIABLE]
    )
    urls = {"retail": retail_url, "operations": operations_url}
    requests = [
        build_feed_request(feed, url, states, start, end, statewide)
        for feed, url in urls.items()
    ]
    fetch_tasks = (
        partial(fetch_feed, space, request, client, load, statewide)
        for request in requests
    )
    records = union_all(space.together(*fetch_tasks))
    fields = records["fields"]
    return records.select(
        "feed",
        "page_offset",
        "record_pos",
        fields["period"].alias("period"),
        F.coalesce(fields["stateid"], fields["location"]).alias("state"),
        F.to_json(fields).alias("record"),
    )
