"""Client for the paginated feed API. It runs inside Spark tasks, so it uses only the standard library."""

import datetime as dt
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.parse import quote_plus, urlencode

from pyspark import cloudpickle

from wattmart.functions.text import REDACTED
from wattmart.sources.pages import MAX_ATTEMPTS

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BACKOFF_SECONDS = 30

# Takes a URL and a timeout in seconds, and returns the HTTP status and response body.
Transport = Callable[[str, float], tuple[int, str]]


def http_get(address: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET request and return the status and body, without raising on HTTP error statuses."""
    try:
        response = urllib.request.urlopen(address, timeout=timeout_seconds)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class FeedRequest:
    """The measures, facet values and inclusive month range to request from a feed.

    ``sort_by`` should be the feed's full key, because stable pagination requires a total order.
    """

    feed: str
    url: str
    measures: Sequence[str]
    facets: Mapping[str, Sequence[str]]
    start: str
    end: str
    sort_by: Sequence[str]
    page_size: int = 5_000

    def address(self, offset: int, api_key: str) -> str:
        """Build the URL for the page at ``offset``."""
        query = [("frequency", "monthly"), ("start", self.start), ("end", self.end)]
        query += [
            (f"data[{index}]", measure) for index, measure in enumerate(self.measures)
        ]
        query += [
            (f"facets[{facet}][]", value)
            for facet, values in self.facets.items()
            for value in values
        ]
        for index, column in enumerate(self.sort_by):
            query += [
                (f"sort[{index}][column]", column),
                (f"sort[{index}][direction]", "asc"),
            ]
        query += [("offset", offset), ("length", self.page_size), ("api_key", api_key)]
        return f"{self.url}?{urlencode(query)}"


@dataclass(frozen=True)
class Client:
    """Feed API client; ``connections`` limits the number of concurrent page requests per feed."""

    api_key: str = field(repr=False)
    transport: Transport = http_get
    timeout_seconds: float = 60
    connections: int = 8
    sleep: Callable[[float], object] = time.sleep

    def attempts(self, request: FeedRequest, offset: int) -> Iterator[dict]:
        """Request a page, retrying with exponential backoff, and yield a log record for each attempt.

        The API key is redacted from every record, even if the service echoes it in the response.
        """
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if attempt > 1:
                self.sleep(min(2 ** (attempt - 2), MAX_BACKOFF_SECONDS))
            try:
                status, body = self.transport(
                    request.address(offset, self.api_key), self.timeout_seconds
                )
            except (OSError, HTTPException):
                status, body = None, None
            yield {
                "page_offset": offset,
                "attempt": attempt,
                "http_status": status,
                "fetched_at": dt.datetime.now(dt.UTC).replace(tzinfo=None),
                "request_url": request.address(offset, REDACTED),
                "body": self._without_key(body),
            }
            if status == 200 and _is_json_object(body):
                return

    def _without_key(self, body: str | None) -> str | None:
        if not (body and self.api_key):
            return body
        return body.replace(self.api_key, REDACTED).replace(
            quote_plus(self.api_key), REDACTED
        )


def _is_json_object(body: str) -> bool:
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False
