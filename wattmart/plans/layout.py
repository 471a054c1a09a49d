"""Warehouse table definitions: typed ``raw`` tables, cleaned ``stage`` tables and the ``mart`` star schema."""

from pyspark.sql import functions as F

from wattmart.operators.dedupe import keep_max_version
from wattmart.schema import Columns, parse_schema
from wattmart.sources.inputs import INPUT_SCHEMAS
from wattmart.sources.tables import TableSpec, partition_by_hash, partition_by_month

LAYERS = ("raw", "stage", "mart")

AREA_MONTH_KEY = ("area_id", "month_date")
FUELS = ("coal", "gas", "nuclear", "renew")
SHARES = tuple(f"share_{fuel}" for fuel in FUELS)
GENERATION = tuple(f"generation_mwh_{group}" for group in ("total", *FUELS))
RETAIL_MEASURES = ("customers", "price_cents_kwh", "revenue_musd", "sales_mkwh")

LINEAGE_COLUMNS = parse_schema(
    "source_name string, source_row_hash string, source_ref string, ingested_at timestamp_ntz"
)
EXPOSURE_MEASURES = parse_schema(
    "dc_count bigint, total_mw double, total_sqft double, avg_mw double, mw_per_100k_sqft double"
)

# Column renames from each source to its raw table.
FACILITY_ALIASES = {"facility_size_sq_ft": "facility_size_sqft"}
RETAIL_ALIASES = {"areaid": "area_id", "customers_units": "customerunits"}
OPERATIONS_ALIASES = {"areaid": "area_id"}


def _doubles(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


def _raw_columns(
    source: str, aliases: dict[str, str], numeric_types: dict[str, str]
) -> Columns:
    """Derive a raw table's schema from its source: rename columns, apply numeric types and add lineage columns."""
    renamed = {
        aliases.get(name, name): dtype
        for name, dtype in INPUT_SCHEMAS[source].items()
        if name != "fetched_at"
    }
    return renamed | numeric_types | LINEAGE_COLUMNS


RAW_FACILITIES = TableSpec(
    "raw/facilities",
    _raw_columns(
        "facility_rows",
        FACILITY_ALIASES,
        parse_schema(
            "lat double, long double, mw_high double, facility_size_sqft double, sizerank_numeric int"
        ),
    ),
    key=("facility_id",),
    reconcile=keep_max_version("line_no"),
)
RAW_RETAIL = TableSpec(
    "raw/retail",
    _raw_columns(
        "retail_feed",
        RETAIL_ALIASES,
        _doubles("customers", "price", "revenue", "sales"),
    ),
    key=("area_id", "period", "stateid", "sectorid"),
    reconcile=keep_max_version("record_no"),
)
RAW_OPERATIONS = TableSpec(
    "raw/operations",
    _raw_columns(
        "ops_feed",
        OPERATIONS_ALIASES,
        parse_schema("""
            consumption_for_eg double, consumption_for_eg_btu double, cost double, generation double,
            total_consumption double, total_consumption_btu double
        """),
    ),
    key=("area_id", "period", "location", "sectorid", "fueltypeid"),
    reconcile=keep_max_version("record_no"),
)

STAGE_RETAIL = TableSpec(
    "stage/retail",
    {**INPUT_SCHEMAS["stored_retail"], "record_no": "bigint"},
    key=(*AREA_MONTH_KEY, "sector_code"),
    reconcile=keep_max_version("record_no"),
    partitioning=partition_by_month("month_date"),
)
STAGE_OPERATIONS = TableSpec(
    "stage/operations",
    parse_schema("""
        area_id bigint, month_date date, ops_sector_id string, fuel_code string, state_code string, fuel_name string,
        generation_thousand_mwh double, cost double, cost_units string,
        consumption_for_eg_btu double, total_consumption_btu double, record_no bigint
    """),
    key=(*AREA_MONTH_KEY, "ops_sector_id", "fuel_code"),
    reconcile=keep_max_version("record_no"),
    partitioning=partition_by_month("month_date"),
)
# Supply control inputs computed from each area-month's own fuel rows. The cost index also depends on all other area-months.
STAGE_FUEL_MIX = TableSpec(
    "stage/fuel_mix",
    parse_schema("area_id bigint, month_date date")
    | _doubles(*GENERATION, *SHARES, "cost_gas", "cost_coal"),
    key=AREA_MONTH_KEY,
    partitioning=partition_by_month("month_date"),
)
STAGE_CONTROLS = TableSpec(
    "stage/supply_controls",
    parse_schema("area_id bigint, month_date date")
    | _doubles(*GENERATION, *SHARES, "fuel_cost_proxy"),
    key=AREA_MONTH_KEY,
)
STAGE_FACILITIES = TableSpec(
    "stage/operating_facilities", INPUT_SCHEMAS["stored_sites"], key=("facility_id",)
)
STAGE_EXPOSURE = TableSpec(
    "stage/area_exposure",
    {"area_id": "bigint", **EXPOSURE_MEASURES, "updated_at": "timestamp_ntz"},
    key=("area_id",),
)
IMPUTATION_RUNS = TableSpec(
    "stage/imputation_runs", INPUT_SCHEMAS["impute_runs"], key=("run_id",)
)
IMPUTATION_RESULTS = TableSpec(
    "stage/imputation_results",
    INPUT_SCHEMAS["impute_results"],
    key=("run_id", "facility_id"),
    partitioning=partition_by_hash("run_id"),
)

DIM_AREA = TableSpec("mart/dim_area", INPUT_SCHEMAS["stored_areas"], key=("area_id",))
DIM_MONTH = TableSpec(
    "mart/dim_month",
    parse_schema("month_sk bigint, month_date date, year int, month int, ym string"),
    key=("month_date",),
)
DIM_SECTOR = TableSpec(
    "mart/dim_sector", INPUT_SCHEMAS["stored_sectors"], key=("sector_code",)
)
DIM_FUEL = TableSpec(
    "mart/dim_fuel",
    parse_schema(
        "fuel_sk bigint, fuel_code string, fuel_name string, fuel_group string"
    ),
    key=("fuel_code",),
)
FACT_RETAIL = TableSpec(
    "mart/fact_retail",
    parse_schema("area_sk bigint, month_sk bigint, sector_sk bigint, record_no bigint")
    | _doubles(*RETAIL_MEASURES),
    key=("area_sk", "month_sk", "sector_sk"),
    reconcile=keep_max_version("record_no"),
    partitioning=lambda: F.col("month_sk"),
)
FACT_FUEL = TableSpec(
    "mart/fact_fuel",
    parse_schema(
        "area_sk bigint, month_sk bigint, fuel_sk bigint, generation_mwh double, fuel_cost_proxy double"
    ),
    key=("area_sk", "month_sk", "fuel_sk"),
)
FACT_EXPOSURE = TableSpec(
    "mart/fact_exposure",
    {"area_sk": "bigint", **EXPOSURE_MEASURES, "updated_at": "timestamp_ntz"},
    key=("area_sk",),
)
ANALYSIS_PANEL = TableSpec(
    "mart/analysis_panel",
    parse_schema("area_id bigint, month_date date, state_code string, ym string")
    | _doubles("res_price_cents_kwh", "res_sales_mkwh", "res_customers")
    | EXPOSURE_MEASURES
    | _doubles(
        "generation_mwh_total", *SHARES, "fuel_cost_proxy", "dc_mw_per_res_mkwh"
    ),
    key=AREA_MONTH_KEY,
)

RAW_TABLES = (RAW_FACILITIES, RAW_RETAIL, RAW_OPERATIONS)
STAGE_TABLES = (
    STAGE_RETAIL,
    STAGE_OPERATIONS,
    STAGE_FUEL_MIX,
    STAGE_CONTROLS,
    STAGE_FACILITIES,
    STAGE_EXPOSURE,
)
MART_TABLES = (
    DIM_AREA,
    DIM_MONTH,
    DIM_SECTOR,
    DIM_FUEL,
    FACT_RETAIL,
    FACT_FUEL,
    FACT_EXPOSURE,
    ANALYSIS_PANEL,
)

# Table specs keyed by the name used in queries, e.g. `mart_dim_area`.
TABLES = {
    spec.name.replace("/", "_"): spec
    for spec in (
        *RAW_TABLES,
        *STAGE_TABLES,
        IMPUTATION_RUNS,
        IMPUTATION_RESULTS,
        *MART_TABLES,
    )
}

# Read-only seed inputs, each holding a table's contents from a previous load.
SEEDS = {
    STAGE_RETAIL.name: "stored_retail",
    STAGE_FACILITIES.name: "stored_sites",
    IMPUTATION_RUNS.name: "impute_runs",
    IMPUTATION_RESULTS.name: "impute_results",
    DIM_AREA.name: "stored_areas",
    DIM_SECTOR.name: "stored_sectors",
}
