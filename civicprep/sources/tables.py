"""Schemas and I/O for the jobs' Parquet tables, each stored as ``<name>.parquet`` in one directory."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civicprep.session import run_concurrently
from civicprep.sources import folders
from civicprep.sources.lines import DELIVERY_SCHEMA

# Columns of the two exports, in source field order.
VIOLATION_ID_COLUMNS = ("violation_id", "building_id", "registration_id")
VIOLATION_TEXT_COLUMNS = tuple("""
    boro_id borough house_number low_house_number high_house_number street_name street_code postcode
    apartment story block lot violation_class inspection_date approved_date original_certify_by_date
    original_correct_by_date new_certify_by_date new_correct_by_date certified_date order_number notice_id
    description notice_issued_date current_status_id current_status current_status_date notice_type
    violation_status rent_impairing latitude longitude community_board council_district census_tract
    structure_number tax_lot neighborhood
    """.split())
VIOLATION_COLUMNS = VIOLATION_ID_COLUMNS + VIOLATION_TEXT_COLUMNS
SHOOTING_TEXT_COLUMNS = tuple("""
    occur_date occur_time boro place_side precinct jurisdiction_code place_class place_desc
    statistical_murder_flag perp_age_group perp_sex perp_race vic_age_group vic_sex vic_race
    x_coord_cd y_coord_cd latitude longitude lon_lat
    """.split())
SHOOTING_COLUMNS = ("incident_key", *SHOOTING_TEXT_COLUMNS)


def _build_schema_ddl(columns: Sequence[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in columns)


_VIOLATION_SCHEMA = f"{_build_schema_ddl(VIOLATION_ID_COLUMNS, 'bigint')}, {_build_schema_ddl(VIOLATION_TEXT_COLUMNS, 'string')}"
_CHANGE_SCHEMA = "update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, withdrawn boolean"

SCHEMAS = {
    "housing_raw": DELIVERY_SCHEMA,
    "shooting_raw": DELIVERY_SCHEMA,
    "housing_indexed": "line_pos bigint, line string",
    "shooting_indexed": "line_pos bigint, line string",
    "housing_shifted": "line_pos bigint, line string",
    "violations": _VIOLATION_SCHEMA,
    "violation_updates": f"{_CHANGE_SCHEMA}, {_VIOLATION_SCHEMA}",
    "shootings": f"incident_key bigint, {_build_schema_ddl(SHOOTING_TEXT_COLUMNS, 'string')}",
    "status_codes": "status string, severity int",
    "postcode_areas": "postcode string, borough string, boundary string",
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``tables_dir``."""
    return f"{tables_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the declared schema of table ``name``, if any, to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table from ``tables_dir``."""
    return read_with_schema(spark, table_path(tables_dir, name), name)


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [read_table(spark, tables_dir, name) for name in names]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as a new Parquet table and read it back."""
    with folders.publishing(df.sparkSession, path) as staging_dir:
        df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(outputs: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Publish new tables, keyed by path, concurrently and return them. Raise before writing if any path exists."""
    spark = next(iter(outputs.values())).sparkSession
    folders.require_paths_absent(spark, *outputs)
    return run_concurrently(
        spark, *(partial(write_table, df, path) for path, df in outputs.items())
    )
