"""Column profiling of the published tables through their SQL views."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.functions.quoting import identifier, literal
from tablewash.jobs.layoffs import CLEAN_TABLE
from tablewash.jobs.publishing import publish_tables
from tablewash.jobs.retail import PREPARED_TABLE
from tablewash.sources.scratch import new_scratch_path
from tablewash.views import register_views


def _column_profile_sql(table: str, column: str, position: int) -> str:
    return f"""
    SELECT {literal(table)} AS table_name, {literal(column)} AS column_name, {position} AS position,
           coalesce(sum(copies), 0) AS row_count, coalesce(sum(copies) FILTER (WHERE value IS NULL), 0) AS null_rows,
           count(value) AS distinct_values
    FROM (SELECT {identifier(column)} AS value, count(*) AS copies FROM {identifier(table)} GROUP BY 1)
    """


def publish_named_tables(spark: SparkSession, source: str) -> DataFrame:
    """Publish both tables, then compute row, null and distinct counts per column with SQL in a separate session."""
    target = new_scratch_path(spark)
    profile_path = new_scratch_path(spark)
    reader_session = spark.newSession()
    publish_tables(spark, source, target)
    register_views(reader_session, target)
    profile_queries = [
        _column_profile_sql(table, column, position)
        for table in (CLEAN_TABLE, PREPARED_TABLE)
        for position, column in enumerate(reader_session.table(table).columns, 1)
    ]
    reader_session.sql("UNION ALL".join(profile_queries)).write.parquet(profile_path)
    return spark.read.parquet(profile_path)
