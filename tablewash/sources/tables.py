"""Schemas and readers for the input tables.

A source directory stores each table as ``NAME.parquet``, either a single file or a directory of files.
It may also be the target of upstream jobs, in which case their published tables take precedence.
"""

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.schema import ColumnTypes, columns_to_ddl, validate_columns
from tablewash.sources.store import Store

LAYOFF_FIELDS: ColumnTypes = {
    "company": "string",
    "location": "string",
    "industry": "string",
    "total_laid_off": "int",
    "percentage_laid_off": "string",
    "date_text": "string",
    "stage": "string",
    "country": "string",
    "funds_raised_millions": "int",
}
TYPED_LAYOFF_FIELDS: ColumnTypes = dict(
    ("event_date", "date") if name == "date_text" else (name, data_type)
    for name, data_type in LAYOFF_FIELDS.items()
)
RETAIL_FIELDS: ColumnTypes = {
    "transaction_id": "bigint",
    "date_text": "string",
    "customer_id": "string",
    "gender": "string",
    "age": "int",
    "product_category": "string",
    "quantity": "int",
    "price_per_unit": "decimal(12,2)",
    "total_amount": "decimal(12,2)",
}
LINE_FIELDS: ColumnTypes = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "line_text": "string",
}

TABLES: dict[str, ColumnTypes] = {
    "layoffs_raw": {"src_id": "bigint", **LAYOFF_FIELDS, "loaded_at": "timestamp_ntz"},
    "layoffs_history": TYPED_LAYOFF_FIELDS,
    "retail_raw": {**RETAIL_FIELDS, "loaded_at": "timestamp_ntz"},
    "layoffs_lines": LINE_FIELDS,
    "retail_lines": LINE_FIELDS,
    "industry_overrides": {
        "override_id": "bigint",
        "company": "string",
        "industry": "string",
    },
    "location_fixes": {
        "fix_id": "bigint",
        "old_value": "string",
        "new_value": "string",
    },
}


def table_path(source: str, name: str) -> str:
    return f"{source}/{name}.parquet"


def table_paths(spark: SparkSession, source: str, name: str) -> list[str]:
    """Return the table's current data paths, preferring the published version if there is one."""
    store = Store(spark, source)
    return store.paths(name) if name in store.names else [table_path(source, name)]


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table with its declared schema. No data files are opened until an action runs."""
    return spark.read.schema(columns_to_ddl(TABLES[name])).parquet(
        *table_paths(spark, source, name)
    )


def read_with_inferred_schema(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table, inferring the schema from its files."""
    return spark.read.parquet(*table_paths(spark, source, name))


def read_validated(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table's declared columns after validating that they exist with the expected types."""
    df = read_with_inferred_schema(spark, source, name)
    validate_columns(df, TABLES[name], name)
    return df.selectExpr(*TABLES[name])
