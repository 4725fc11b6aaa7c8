"""Create Spark catalog tables with a declared schema and insert into them by column position."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.operators.schema import (
    ColumnTypes,
    columns_to_ddl,
    validate_columns_by_position,
)
from tablewash.sources.store import Update


@contextmanager
def _temporary_external_table(
    spark: SparkSession, schema: StructType, location: str
) -> Iterator[str]:
    """Register a staging table and drop it on exit. The table is external, so its data files are preserved."""
    table_name = f"staging_{uuid.uuid4().hex}"
    spark.catalog.createTable(
        table_name, path=location, source="parquet", schema=schema
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def create_and_insert(
    update: Update, name: str, columns: ColumnTypes, df: DataFrame
) -> DataFrame:
    """Create an empty table with the declared schema, insert ``df`` by column position and return the table.

    The input schema is validated before anything is written, because Spark would otherwise
    silently cast numbers to strings.
    """
    validate_columns_by_position(df, columns, name)
    schema = StructType.fromDDL(columns_to_ddl(columns))
    with _temporary_external_table(
        df.sparkSession, schema, update.new_location(name, schema)
    ) as staging_table:
        df.write.insertInto(staging_table)
    return update.read(name)
