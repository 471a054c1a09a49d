"""Parsing of logged responses from a paginated JSON API.

A pull is a single extraction. Its pages start at offsets 0, ``page_size`` and so on; pagination stops after an
empty page, or when the next offset reaches the total declared by the first page. The last page is found by
aggregation rather than iteration, so a pull of any length is distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.functions.columns import is_true, alias_columns
from wattmart.functions.json_text import is_json_object
from wattmart.functions.numbers import integer_divide
from wattmart.functions.text import matches_fully
from wattmart.runtime import checkpoint_dataframe

MAX_ATTEMPTS = 6
PULL_KEY = ["feed", "pull_id"]
PAGE_KEY = [*PULL_KEY, "page_offset"]

# Keep records as JSON strings in the envelope so one malformed record cannot invalidate the whole page.
ENVELOPE_SCHEMA = "response struct<total: string, data: array<string>>"

_PAGES_PER_CHUNK = 64


def is_successful_response() -> Column:
    """Return whether a response has HTTP status 200 and a JSON object as its body."""
    return is_true(F.col("http_status") == 200) & is_json_object("body")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into ``is_usable``, ``records`` (JSON strings), ``n_records`` and ``declared_total``."""
    total = F.col("_page.total")
    records = F.col("_page.data")
    parsed_cols = {
        "is_usable": (F.col("attempt") <= MAX_ATTEMPTS) & is_successful_response(),
        "records": records,
        "n_records": F.zeroifnull(F.array_size(records)).cast("bigint"),
        "declared_total": F.when(
            matches_fully(total, "[0-9]+"), total.try_cast("bigint")
        ),
    }
    return (
        responses.withColumn("_page", F.from_json("body", ENVELOPE_SCHEMA)["response"])
        .withColumns(parsed_cols)
        .drop("_page")
    )


def explode_page_records(responses: DataFrame) -> DataFrame:
    """Return one row per record, with its 0-based ``record_pos`` in the page and its ``fields`` as a string map."""
    return (
        parse_responses(responses)
        .select(
            *PAGE_KEY,
            "response_id",
            F.posexplode("records").alias("record_pos", "record"),
        )
        .withColumn("fields", F.from_json("record", "map<string, string>"))
        .drop("record")
    )


class PaginationResolver:
    """Determines which pages each pull reads, shuffling only page metadata and never response bodies."""

    def __init__(
        self, responses: DataFrame, page_size: int, required: Sequence[str] = ()
    ) -> None:
        self._required = required
        self._page_size = page_size
        self._slots = checkpoint_dataframe(
            _build_page_offsets(responses, page_size, required)
        )

    def pulls(self) -> DataFrame:
        """Return each pull's ``responses``, ``declared_total``, ``pages_read``, ``records_read`` and ``outcome``.

        The outcome is ``failed`` if a required page is missing. Otherwise it is ``complete``, ``short`` or ``over``,
        depending on how the record count compares with the declared total. ``missing_fields`` lists the required
        fields that appear in no record.
        """
        bounds_df = _compute_pagination_bounds(self._slots, self._page_size)
        # collect_set only holds subsets of the required fields, so it stays small regardless of the page count.
        aggregations = alias_columns(
            records_read=F.sum("page.n_records"),
            found=F.flatten(F.collect_set("page.found")),
        )
        pull_stats_df = self.pages(bounds_df).groupBy(*PULL_KEY).agg(*aggregations)
        records_read = F.col("records_read")
        declared_total = F.col("declared_total")
        outcome = (
            F.when(F.col("has_failed"), "failed")
            .when(records_read < declared_total, "short")
            .when(records_read > declared_total, "over")
            .otherwise("complete")
        )
        missing_fields = F.array_except(
            _string_array_literal(self._required),
            F.coalesce("found", _string_array_literal([])),
        )
        return (
            bounds_df.join(pull_stats_df, PULL_KEY, "left")
            .fillna({"records_read": 0})
            .withColumns({"outcome": outcome, "missing_fields": missing_fields})
            .drop("has_failed", "found")
        )

    def pages(self, pulls_df: DataFrame) -> DataFrame:
        """Return the pages read by the given pulls, each with its ``response_id``.

        The join key includes a page chunk index to avoid skew from very long pulls.
        """
        last_chunk = integer_divide(
            F.greatest(F.col("pages_read") - 1, F.lit(0)), _PAGES_PER_CHUNK
        )
        chunks_df = pulls_df.select(
            *PULL_KEY,
            "pages_read",
            F.explode(F.sequence(F.lit(0), last_chunk)).alias("stretch"),
        )
        return (
            self._slots.select(
                "*",
                "page.response_id",
                integer_divide("page_no", _PAGES_PER_CHUNK).alias("stretch"),
            )
            .join(chunks_df, [*PULL_KEY, "stretch"])
            .filter("page_no < pages_read")
        )


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def _find_present_fields(required: Sequence[str]) -> Column:
    """Return the required fields present in at least one record of a page."""
    if not required:
        return _string_array_literal([])
    field_names = F.flatten(
        F.transform(
            "records",
            lambda record: F.coalesce(
                F.json_object_keys(record), _string_array_literal([])
            ),
        )
    )
    return F.array_intersect(_string_array_literal(required), field_names)


def _build_page_offsets(
    responses: DataFrame, page_size: int, required: Sequence[str]
) -> DataFrame:
    """Return one row per requested or next-page offset; ``page`` describes its first usable response."""
    page = F.struct(
        "response_id",
        "n_records",
        "declared_total",
        _find_present_fields(required).alias("found"),
    )
    offset = F.col("page_offset")
    was_requested = F.col("ahead") == 0
    current_and_next_offsets = F.array(offset, F.try_add(offset, F.lit(page_size)))
    return (
        parse_responses(responses)
        .withColumn("page", F.when(F.col("is_usable"), page))
        .select(
            *PULL_KEY,
            "page",
            F.posexplode(current_and_next_offsets).alias("ahead", "page_offset"),
        )
        .groupBy(*PAGE_KEY)
        .agg(
            *alias_columns(
                responses=F.count_if(was_requested),
                page=F.min(F.when(was_requested, F.col("page"))),
            )
        )
        .withColumn(
            "page_no",
            F.when(
                (offset >= 0) & (offset % page_size == 0),
                integer_divide(offset, page_size),
            ),
        )
    )


def _compute_pagination_bounds(offsets_df: DataFrame, page_size: int) -> DataFrame:
    """Compare each pull's required page count with the number of contiguous pages available."""
    page_no = F.col("page_no")
    has_page = F.isnotnull("page")
    bounds_df = offsets_df.groupBy(*PULL_KEY).agg(
        F.sum("responses").alias("responses"),
        F.max(
            F.when((page_no == 0) & has_page, F.zeroifnull("page.declared_total"))
        ).alias("declared_total"),
        F.min(F.when(F.col("page.n_records") == 0, page_no)).alias("first_empty"),
        F.min(F.when(~has_page, page_no)).alias("first_gap"),
    )
    last_declared_page = integer_divide(
        F.greatest("declared_total", F.lit(1)) - 1, page_size
    )
    required_pages = F.least("first_empty", last_declared_page) + 1
    available_pages = F.when(F.isnull("declared_total"), 0).otherwise(
        F.col("first_gap")
    )
    return bounds_df.select(
        *PULL_KEY,
        "responses",
        "declared_total",
        F.least(required_pages, available_pages).alias("pages_read"),
        (available_pages < required_pages).alias("has_failed"),
    )
