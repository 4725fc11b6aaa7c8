"""Jobs that ingest CSV files into a raw table and quarantine malformed lines."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tablewash.operators.grouping import aggregate
from tablewash.operators.joins import lookup_join
from tablewash.sources.csv_files import (
    FILE_COLUMNS,
    LOADED,
    CsvLayout,
    list_files,
    parse_lines,
    read_headers,
    read_lines,
)
from tablewash.sources.files import Folder
from tablewash.sources.scratch import materialize
from tablewash.sources.store import Store, Update
from tablewash.sources.tables import (
    LAYOFF_FIELDS,
    RETAIL_FIELDS,
    read_validated,
    table_path,
)

LAYOFFS_CSV = CsvLayout(
    "layoffs",
    tuple("date" if name == "date_text" else name for name in LAYOFF_FIELDS),
    LAYOFF_FIELDS,
)
RETAIL_CSV = CsvLayout(
    "retail",
    (
        "Transaction ID",
        "Date",
        "Customer ID",
        "Gender",
        "Age",
        "Product Category",
        "Quantity",
        "Price per Unit",
        "Total Amount",
    ),
    RETAIL_FIELDS,
)


class IngestTables(NamedTuple):
    raw: str
    quarantine: str
    files: str
    skipped: str


def get_ingest_tables(layout: CsvLayout) -> IngestTables:
    """Return the target table names for a CSV layout, such as ``layoffs_raw``."""
    return IngestTables(*(f"{layout.name}_{suffix}" for suffix in IngestTables._fields))


def write_lines(
    update: Update,
    lines_df: DataFrame,
    layout: CsvLayout,
    files_df: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once and append each to the raw or quarantine table.

    Returns the loaded and rejected rows as stored. Files listed from a folder (``files_df``) must have a
    recognized header.
    """
    tables = get_ingest_tables(layout)
    lineage_columns = ["file_name", "bigint(line_no) AS line_no"]
    headers_df = materialize(read_headers(lines_df, layout))
    nonstandard_headers_df = headers_df.filter(
        "positions IS NOT NULL" + ("" if files_df is None else " OR NOT header_ok")
    )
    rejected_text = expr(f"if(status = '{LOADED}', NULL, line_text)")
    parsed_df = materialize(
        parse_lines(lines_df, layout, nonstandard_headers_df).withColumn(
            "line_text", rejected_text
        )
    )

    file_stats_df = aggregate(
        parsed_df.select("file_name", "line_id", "status").unionByName(
            headers_df, allowMissingColumns=True
        ),
        ["file_name"],
        f"count_if(status = '{LOADED}') AS loaded_rows",
        f"count_if(status <> '{LOADED}') AS rejected_rows",
        "bool_or(header_ok IS TRUE) AS header_ok",
        "max(line_id) AS last_line_id",
    )
    stats_without_metadata_df = file_stats_df.selectExpr(
        "*", "bigint(NULL) AS file_bytes", "timestamp(NULL) AS file_changed_at"
    )
    valid_df = parsed_df.filter(f"status = '{LOADED}'")
    invalid_df = parsed_df.filter(f"status <> '{LOADED}'")
    loaded_df, rejected_df, _ = update.append_all(
        {
            tables.raw: valid_df.selectExpr(
                "line_id AS src_id",
                *layout.columns,
                "localtimestamp() AS loaded_at",
                *lineage_columns,
            ),
            tables.quarantine: invalid_df.selectExpr(
                "line_id", *lineage_columns, "line_text", "status AS reason"
            ),
            tables.files: (
                stats_without_metadata_df
                if files_df is None
                else file_stats_df.join(files_df.select(*FILE_COLUMNS), "file_name")
            ),
        }
    )
    update.compact()
    return loaded_df, rejected_df


def filter_new_lines(
    store: Store, lines_df: DataFrame, layout: CsvLayout
) -> DataFrame | None:
    """Return the lines from files not yet ingested, or ``None`` if earlier loads covered them all."""
    files_table = get_ingest_tables(layout).files
    if files_table not in store.names:
        return lines_df
    new_lines_df = lookup_join(
        lines_df,
        store.read(files_table).select("file_name"),
        ["file_name"],
        "left_anti",
    )
    return None if new_lines_df.isEmpty() else new_lines_df


def ingest_lines(store: Store, lines_df: DataFrame, layout: CsvLayout) -> None:
    """Load valid lines into the raw table, quarantine the rest and record per-file counts.

    Each line's ID becomes its row's ``src_id``. Files are identified by name and loaded only once. The three
    tables are updated atomically, so an interrupted load is safe to retry.
    """
    if (new_lines_df := filter_new_lines(store, lines_df, layout)) is not None:
        with store.update() as update:
            write_lines(update, new_lines_df, layout)


def _migrate_existing_table(
    spark: SparkSession, update: Update, target: str, layout: CsvLayout
) -> None:
    """Seed the raw table from any unmanaged table of the same name in the target, which it will shadow."""
    raw_table = get_ingest_tables(layout).raw
    if raw_table not in update.names and Folder(
        spark, table_path(target, raw_table)
    ).exists(""):
        existing_df = read_validated(spark, target, raw_table)
        src_id_sql = (
            "src_id" if "src_id" in existing_df.columns else "bigint(NULL) AS src_id"
        )
        lineage_columns = ["string(NULL) AS file_name", "bigint(NULL) AS line_no"]
        update.append(
            raw_table,
            existing_df.selectExpr(
                src_id_sql, *layout.columns, "loaded_at", *lineage_columns
            ),
        )


def _get_last_line_id(update: Update, tables: IngestTables) -> int:
    for table, column in [(tables.files, "last_line_id"), (tables.raw, "src_id")]:
        if (
            table in update.names
            and (max_id := update.read(table).agg(F.max(column)).first()[0]) is not None
        ):
            return max_id
    return 0


def ingest_folder(
    spark: SparkSession, source: str, target: str, layout: CsvLayout
) -> Store:
    """Incrementally load new CSV files from a folder. Line IDs continue from the previous load.

    The ``skipped`` table lists files that are ``not_csv`` or have ``changed`` since they were loaded. New
    lines in a changed file cannot be identified, so they must be delivered under a new file name.
    """
    store = Store(spark, target)
    tables = get_ingest_tables(layout)
    listing_df = list_files(spark, source).withColumn("version", struct(*FILE_COLUMNS))
    loaded_files_df = (
        store.read(tables.files) if tables.files in store.names else listing_df.limit(0)
    )
    listing_df = listing_df.join(
        loaded_files_df.select("file_name", struct(*FILE_COLUMNS).alias("loaded")),
        "file_name",
        "left",
    )
    skip_reason_sql = "CASE WHEN NOT is_csv THEN 'not_csv' WHEN loaded <> version THEN 'changed' END AS reason"
    listing_df = materialize(
        listing_df.selectExpr(
            *FILE_COLUMNS, skip_reason_sql, "is_csv AND loaded IS NULL AS is_new"
        )
    )

    new_files_df = listing_df.filter("is_new")
    skipped_df = listing_df.filter("reason IS NOT NULL").drop("is_new")
    with store.update() as update:
        update.notes[tables.skipped] = update.replace(
            tables.skipped, skipped_df
        ).count()
        if not new_files_df.isEmpty():
            _migrate_existing_table(spark, update, target, layout)
            write_lines(
                update,
                read_lines(source, new_files_df, _get_last_line_id(update, tables) + 1),
                layout,
                new_files_df,
            )
    return store


def ingest_layoffs(spark: SparkSession, source: str, target: str) -> Store:
    """Load a folder of layoff CSV files."""
    return ingest_folder(spark, source, target, LAYOFFS_CSV)


def ingest_retail(spark: SparkSession, source: str, target: str) -> Store:
    """Load a folder of retail CSV files."""
    return ingest_folder(spark, source, target, RETAIL_CSV)


def read_line_statuses(store: Store, layout: CsvLayout) -> DataFrame:
    """Return the ingestion ``status`` of each stored line, with its parsed values if it was loaded."""
    tables = get_ingest_tables(layout)
    loaded_df = store.read(tables.raw).selectExpr(
        "src_id AS line_id", f"'{LOADED}' AS status", *layout.columns
    )
    rejected_df = store.read(tables.quarantine).selectExpr(
        "line_id", "reason AS status"
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)
