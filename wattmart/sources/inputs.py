"""Input tables and their schemas. Each is stored at ``<source_dir>/<name>.parquet``, as a file or directory."""

from pyspark.sql import DataFrame, SparkSession

from wattmart.schema import Columns, to_ddl, parse_schema

# The columns of the facility file, in file order.
FACILITY_FILE_SCHEMA = dict.fromkeys(
    """
    facility_id name address city state zip location_confidence purpose operator tenant location_determination
    info_source_1 info_source_2 info_source_3 info_source_4 info_source_5 info_source_6 info_source_7 info_source_8
    lat long date_created date_updated mw_high sizerank sizerank_numeric power_source dedicated_power_plant
    number_of_generators number_of_buildings cooling_source facility_size_sq_ft cooling_type property_size_acres
    project_cost other_info status status_detail expected_date_online county
    """.split(),
    "string",
)

INPUT_SCHEMAS: dict[str, Columns] = {
    "facility_rows": parse_schema("line_no bigint, area_id bigint")
    | FACILITY_FILE_SCHEMA,
    "facility_uploads": parse_schema(
        "upload_id bigint, file_name string, received_at timestamp_ntz, content string"
    ),
    "retail_feed": parse_schema("""
        record_no bigint, fetched_at timestamp_ntz, area_id bigint, period string,
        stateid string, statedescription string, sectorid string, sectorname string,
        customers string, price string, revenue string, sales string,
        customers_units string, price_units string, revenue_units string, sales_units string
    """),
    "ops_feed": parse_schema("""
        record_no bigint, fetched_at timestamp_ntz, area_id bigint, period string,
        location string, statedescription string, sectorid string, sectordescription string,
        fueltypeid string, fueltypedescription string,
        consumption_for_eg string, consumption_for_eg_units string,
        consumption_for_eg_btu string, consumption_for_eg_btu_units string,
        cost string, cost_units string,
        generation string, generation_units string,
        total_consumption string, total_consumption_units string,
        total_consumption_btu string, total_consumption_btu_units string
    """),
    "feed_pages": parse_schema("""
        response_id bigint, pull_id bigint, feed string, page_offset bigint,
        attempt int, http_status int, fetched_at timestamp_ntz, request_url string, body string
    """),
    "study_panel": parse_schema("""
        area_id bigint, month_date date, state_code string,
        res_price_cents_kwh double, res_sales_mkwh double, res_customers double,
        dc_count int, total_mw double, generation_mwh_total double,
        share_coal double, share_gas double, share_nuclear double, share_renew double, fuel_cost_proxy double
    """),
    "impute_runs": parse_schema("""
        run_id string, run_ts timestamp_ntz, algorithm string, params string, metrics string, is_current boolean
    """),
    "impute_results": parse_schema("""
        run_id string, facility_id string, mw_imputed double, mw_pred double,
        diagnostics string, inserted_at timestamp_ntz
    """),
    "stored_sites": parse_schema("""
        facility_id string, area_id bigint, name string, state_code string, county string, city string,
        lat double, long double, status string, status_detail string,
        facility_size_sqft double, sizerank string, sizerank_numeric int,
        mw_reported double, mw_imputed double, mw_final double,
        mw_source string, imputation_model string, imputation_notes string, updated_at timestamp_ntz
    """),
    "stored_retail": parse_schema("""
        area_id bigint, month_date date, sector_code string, state_code string,
        customers double, price_cents_kwh double, revenue_musd double, sales_mkwh double
    """),
    "stored_areas": parse_schema("area_sk bigint, area_id bigint"),
    "stored_sectors": parse_schema(
        "sector_sk bigint, sector_code string, sector_name string"
    ),
}


def get_input_path(source_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{source_dir}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        get_input_path(source_dir, name)
    )


def read_raw_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, for validation or profiling."""
    return spark.read.parquet(get_input_path(source_dir, name))
