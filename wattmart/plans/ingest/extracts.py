"""Extract records from logged feed API responses and reconcile the record counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import ColumnOrName
from wattmart.functions.names import normalize_field
from wattmart.functions.text import redact_api_key
from wattmart.operators.conform import resolve_target_name
from wattmart.operators.joins import join_lookup
from wattmart.operators.numbering import number_rows
from wattmart.operators.reshape import union_all
from wattmart.plans.ingest.raw import FEEDS, RawSource, load_raw
from wattmart.plans.layout import STAGE_OPERATIONS, STAGE_RETAIL
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import checkpoint_dataframe
from wattmart.sources import files
from wattmart.sources.inputs import get_input_path
from wattmart.sources.pages import (
    PAGE_KEY,
    PaginationResolver,
    is_successful_response,
    parse_responses,
    explode_page_records,
)
from wattmart.sources.tables import TableSpec

LOGGED_PAGE_SIZE = 25

# A layout holds all of a record's field names, so its broadcast limit is much lower than for simple codes.
_MAX_BROADCAST_LAYOUTS = 10_000

_RECORD_COLUMNS = {
    "feed": "string",
    "pull_id": "bigint",
    "page_offset": "bigint",
    "response_id": "bigint",
    "record_pos": "int",
    "fields": "map<string, string>",
}

# Each response is allocated a range of ``size`` record numbers ending at ``record_no``.
_ALLOCATION_COLUMNS = {
    "origin": "string",
    "response_id": "bigint",
    "size": "int",
    "record_no": "bigint",
}
_STAGE_TABLES = {"retail": STAGE_RETAIL, "operations": STAGE_OPERATIONS}


def extract_records(
    workspace: Workspace,
    responses: DataFrame,
    feed: str,
    page_size: int,
    table_name: str,
) -> DataFrame:
    """Append the records from a feed's valid pulls to a snapshot table and return the full snapshot.

    A pull is rejected if it is missing a page or a required field. Pages already in the snapshot are
    skipped and new ones are appended atomically, so reruns neither lose nor duplicate pages.
    """
    responses = responses.filter(F.col("feed") == feed)
    resolver = PaginationResolver(responses, page_size, FEEDS[feed].required)
    validation_columns = {
        "missing_fields": F.array_join("missing_fields", ","),
        "is_accepted": (F.col("outcome") != "failed") & (F.size("missing_fields") == 0),
    }
    pulls = checkpoint_dataframe(resolver.pulls().withColumns(validation_columns))
    snapshot = workspace.table(TableSpec(table_name, _RECORD_COLUMNS))
    new_pages = resolver.pages(pulls.filter("is_accepted")).join(
        snapshot.read().filter("record_pos = 0"), PAGE_KEY, "left_anti"
    )
    new_response_ids = new_pages.select("response_id")
    workspace.together(
        lambda: snapshot.append(
            explode_page_records(
                responses.join(new_response_ids, "response_id", "left_semi")
            )
        ),
        lambda: workspace.listing(f"{feed}_pulls", pulls),
    )
    return snapshot.read()


def extract_retail_pages(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Flatten the retail responses into a snapshot of records, skipping failed attempts."""
    records = _extract_logged(Workspace(spark, source_dir, run), "retail")
    return _with_fields(
        records,
        "period",
        "areaid",
        "stateid",
        "sectorid",
        "customers",
        "price",
        "revenue",
        "sales",
    )


def extract_operations_pages(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Flatten the generation responses into a snapshot of records, skipping failed attempts."""
    records = _extract_logged(Workspace(spark, source_dir, run), "operations")
    keys = ["period", "areaid", "location", "sectorid", "fueltypeid"]
    return _with_fields(
        records,
        *keys,
        "generation",
        "cost",
        "consumption-for-eg-btu",
        "total-consumption-btu",
    )


def with_record_numbers(
    workspace: Workspace, records: DataFrame, feed: str, origin: str
) -> DataFrame:
    """Assign extracted records a ``record_no`` above the high-water mark, ordered by response and position.

    A fetched record therefore ranks as newer than all previously landed or stored records. Each response in the
    ``origin`` log is allocated a number range once and reuses it on reload.
    """
    source = FEEDS[feed]
    allocation_table = workspace.table(
        TableSpec(f"raw/{feed}_record_numbers", _ALLOCATION_COLUMNS)
    )
    response_sizes = records.groupBy("response_id").agg(
        (F.max("record_pos") + 1).alias("size")
    )
    new_responses = response_sizes.join(
        allocation_table.read().filter(F.col("origin") == origin),
        "response_id",
        "left_anti",
    )
    numbered_df, new_count = number_rows(new_responses, ["response_id"], "place")
    if new_count:
        existing_dfs = [
            allocation_table.read(),
            workspace.read(source.table),
            workspace.read(_STAGE_TABLES[feed]),
        ]
        if files.exists(
            workspace.spark, get_input_path(workspace.source_dir, source.name)
        ):
            existing_dfs.append(workspace.input(source.name))
        (max_record_no,), (range_size,) = workspace.together(
            union_all(df.select("record_no") for df in existing_dfs)
            .agg(F.zeroifnull(F.max("record_no")))
            .first,
            numbered_df.agg(F.max("size")).first,
        )
        allocation_table.append(
            numbered_df.withColumns(
                {
                    "origin": F.lit(origin),
                    "record_no": numbered_df.place * range_size + max_record_no,
                }
            )
        )
    allocated_df = records.join(
        allocation_table.read().filter(F.col("origin") == origin), "response_id"
    )
    record_no = (
        allocated_df.record_no - allocated_df["size"] + 1 + allocated_df.record_pos
    )
    return allocated_df.select(*records.columns, record_no.alias("record_no"))


def pivot_records_to_feed(records: DataFrame, source: RawSource) -> DataFrame:
    """Pivot the field maps of numbered records into the feed's columns, resolving field name variants.

    An exact column name match takes precedence; otherwise the first matching variant is used.
    Names are resolved once per field layout instead of once per record.
    """
    records = records.withColumn("layout", F.map_keys("fields"))
    layouts = checkpoint_dataframe(
        _with_field_positions(records.select("layout").distinct(), source)
    )
    (mapped_columns,) = (
        layouts.select(F.explode("targets").alias("target"))
        .agg(F.collect_set("target"))
        .first()
    )
    values = (
        F.get(F.map_values("fields"), F.get("places", index)).alias(name)
        for index, name in enumerate(source.columns)
        if name in mapped_columns or name in source.required
    )
    return join_lookup(
        records, layouts, "layout", layouts.count(), _MAX_BROADCAST_LAYOUTS
    ).select("record_no", *values)


def extract_feed(workspace: Workspace, feed: str) -> DataFrame:
    """Extract a feed's logged responses into records with the same columns and numbering as landed records."""
    return pivot_records_to_feed(
        with_record_numbers(
            workspace, _extract_logged(workspace, feed), feed, "logged"
        ),
        FEEDS[feed],
    )


def load_extracted_retail(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Extract the retail responses and load them into the typed raw table."""
    return _load_logged(Workspace(spark, source_dir, run), "retail")


def load_extracted_operations(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Extract the generation responses and load them into the typed raw table."""
    return _load_logged(Workspace(spark, source_dir, run), "operations")


def audit_feed_pulls(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Reconcile each pull's fetched record count with the total declared by the API."""
    responses = Workspace(spark, source_dir, run).input("feed_pages")
    return (
        PaginationResolver(responses, LOGGED_PAGE_SIZE).pulls().drop("missing_fields")
    )


def map_feed_fields(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Return the mapping from API field names to raw columns; unmapped fields would be dropped on load."""
    responses = Workspace(spark, source_dir, run).input("feed_pages")
    fields = (
        parse_responses(
            responses.filter(F.col("feed").isin(*FEEDS) & is_successful_response())
        )
        .withColumn("record", F.explode("records"))
        .withColumn(
            "source_field", F.explode(F.array_distinct(F.json_object_keys("record")))
        )
        .groupBy("feed", "source_field")
        .agg(F.count("*").alias("n_records"))
        .withColumn("normalized", normalize_field.of_column("source_field"))
    )
    targets = (
        F.when(F.col("feed") == feed, _resolve_raw_column(source, "normalized"))
        for feed, source in FEEDS.items()
    )
    return fields.withColumn("target_column", F.coalesce(*targets))


def redact_request_urls(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Build lineage columns from each request URL, with the API key redacted."""
    responses = Workspace(spark, source_dir, run).input("feed_pages")
    source_ref = redact_api_key("request_url")
    return responses.select(
        "response_id",
        responses.feed.alias("source_name"),
        source_ref.alias("source_ref"),
        (source_ref != responses.request_url).alias("was_redacted"),
    )


def _extract_logged(workspace: Workspace, feed: str) -> DataFrame:
    return extract_records(
        workspace,
        workspace.input("feed_pages"),
        feed,
        LOGGED_PAGE_SIZE,
        f"raw/{feed}_extract",
    )


def _load_logged(workspace: Workspace, feed: str) -> DataFrame:
    return load_raw(
        workspace,
        FEEDS[feed],
        extract_feed(workspace, feed),
        get_input_path(workspace.source_dir, "feed_pages"),
    )


def _with_fields(records: DataFrame, *fields: str) -> DataFrame:
    values = (
        records["fields"][field].alias(field.replace("-", "_")) for field in fields
    )
    return records.select("pull_id", "page_offset", "record_pos", *values)


def _with_field_positions(layouts: DataFrame, source: RawSource) -> DataFrame:
    """Add ``targets`` (each field's raw column) and ``places`` (each raw column's layout index, -1 if absent)."""

    def find_field_index(name: Column) -> Column:
        exact_pos = F.array_position("layout", name)
        return (
            F.when(exact_pos > 0, exact_pos)
            .otherwise(F.array_position("targets", name))
            .cast("int")
            - 1
        )

    targets = F.transform(
        F.transform("layout", normalize_field.of_column),
        lambda name: _resolve_raw_column(source, name),
    )
    positions = F.transform(F.lit(list(source.columns)), find_field_index)
    return layouts.withColumn("targets", targets).withColumn("places", positions)


def _resolve_raw_column(source: RawSource, normalized_name: ColumnOrName) -> Column:
    """Return the name of the raw column that a normalized field name maps to."""
    return resolve_target_name(
        normalized_name,
        [name for name in source.columns if name != "record_no"],
        source.aliases,
    )
