"""Table specifications of the star schema.

A ``TableSpec`` carries what a Spark user needs to create, write, check and
join a table: its column types, its key, the columns that must hold a value,
its references to other tables and its storage layout.  Generated keys are
BIGINT; measures are 8-byte doubles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "BINARY": BinaryType(),
    "BOOLEAN": BooleanType(),
}


def struct(columns: str) -> StructType:
    """Build a nullable ``StructType`` from ``"name TYPE, name TYPE"`` text."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """Name, columns, key, NOT NULL columns, references and layout of a table."""

    name: str
    columns_ddl: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    # (column, referenced table, referenced column)
    references: tuple[tuple[str, str, str], ...] = ()
    # Layout: hash-distribute rows by these columns (rows of one key together) ...
    distribute_by: tuple[str, ...] = ()
    # ... or range-partition by these (each file covers a narrow key range) ...
    range_by: tuple[str, ...] = ()
    # ... and sort each file by these, so Parquet statistics can skip row groups.
    sort_by: tuple[str, ...] = ()
    replicated: bool = False

    @property
    def schema(self) -> StructType:
        return struct(self.columns_ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def sql_columns(self) -> str:
        """Column list for ``CREATE TABLE``, with every name quoted."""
        return ", ".join(
            f"`{f.name}` {f.dataType.simpleString().upper()}" for f in self.schema.fields
        )


STAGE_TEMPERATURE = TableSpec(
    "stage_temperature",
    "dt DATE, average_temperature DOUBLE, average_temperature_uncertainty DOUBLE, country STRING",
)

STAGE_CROP_PRODUCTION = TableSpec(
    "stage_crop_production",
    "area_code INT, area STRING, item_code INT, item STRING, element_code INT, element STRING, "
    "year_code INT, year INT, unit STRING, value DOUBLE, flag_code STRING, note STRING",
    # Written where it is loaded, each file in year order: its readers scan every year.
    sort_by=("year",),
)

STAGE_FLAG = TableSpec("stage_flag", "flag_code STRING, flag_description STRING")

STAGE_AGRI_CHEMICAL = TableSpec(
    "stage_agri_chemical",
    "series_id STRING, name STRING, units STRING, f STRING, copyright STRING, source STRING, "
    "geography STRING, start INT, end INT, last_historical_period INT, "
    "last_updated TIMESTAMP_NTZ, year INT, value DOUBLE",
)

TEMPERATURE = TableSpec(
    "temperature",
    "temperature_id BIGINT, year INT, average_temperature DOUBLE, "
    "average_temperature_uncertainty DOUBLE",
    key=("temperature_id",),
    sort_by=("year",),
    replicated=True,
)

AGRI_CHEM_PROD_INDEX = TableSpec(
    "agri_chem_prod_index",
    "production_id BIGINT, units STRING, year INT, value DOUBLE, last_historical_period INT, "
    "last_updated TIMESTAMP_NTZ",
    key=("production_id",),
    sort_by=("year",),
    replicated=True,
)

ITEM = TableSpec(
    "item", "item_code INT, item_name STRING", key=("item_code",), sort_by=("item_code",),
    replicated=True,
)

ELEMENT = TableSpec(
    "element",
    "element_code INT, element_name STRING, unit STRING",
    key=("element_code",),
    sort_by=("element_code",),
    replicated=True,
)

FLAG = TableSpec(
    "flag", "flag_code STRING, flag_description STRING", key=("flag_code",),
    sort_by=("flag_code",), replicated=True,
)

CROP_PRODUCTION = TableSpec(
    "crop_production",
    "crop_production_id BIGINT, item_code INT, element_code INT, year INT, value DOUBLE, "
    "flag_code STRING, chem_production_id BIGINT, temperature_id BIGINT",
    key=("crop_production_id",),
    required=("crop_production_id", "item_code", "element_code", "flag_code"),
    references=(
        ("item_code", "item", "item_code"),
        ("element_code", "element", "element_code"),
        ("flag_code", "flag", "flag_code"),
        ("temperature_id", "temperature", "temperature_id"),
        ("chem_production_id", "agri_chem_prod_index", "production_id"),
    ),
    distribute_by=("item_code",),
    sort_by=("year",),
)

STAGING_TABLES = (STAGE_TEMPERATURE, STAGE_FLAG, STAGE_CROP_PRODUCTION, STAGE_AGRI_CHEMICAL)
DIMENSION_TABLES = (TEMPERATURE, AGRI_CHEM_PROD_INDEX, ITEM, ELEMENT, FLAG)
FACT_TABLES = (CROP_PRODUCTION,)
ALL_TABLES = STAGING_TABLES + DIMENSION_TABLES + FACT_TABLES
SPECS = {spec.name: spec for spec in ALL_TABLES}

# Raw inputs as line tables or typed rows, one Parquet folder each.
CROP_OBSERVATIONS = STAGE_CROP_PRODUCTION.schema
RAW_LINES = struct("file_name STRING, line_no BIGINT, raw BINARY")
RAW_JSON_LINES = struct("file_name STRING, line_no BIGINT, line STRING")

REPORT = struct(
    "table_name STRING, check_name STRING, n_rows BIGINT, n_violations BIGINT, passed BOOLEAN"
)
