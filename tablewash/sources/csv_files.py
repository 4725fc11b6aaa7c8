"""Strict CSV parsing and CSV writing.

Spark's CSV reader is permissive: it repairs malformed quoting and reads empty fields as null. Raw tables
must preserve the source data, so this module reads files as text and validates and splits each line itself.
Each record is a single line. A field is either fully double-quoted, with embedded quotes doubled, or
contains no quotes or commas.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewash.functions.quoting import identifier, literal
from tablewash.operators.grouping import aggregate
from tablewash.operators.joins import lookup_join
from tablewash.operators.parallelism import spread
from tablewash.operators.schema import ColumnTypes
from tablewash.sources.scratch import materialize

NULL_TEXT = "NULL"
LOADED = "loaded"
BAD_HEADER = "bad_header"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

FILE_COLUMNS = ["file_name", "file_bytes", "file_changed_at"]
_FILE_METADATA_EXPRS = [
    "_metadata.file_path AS file_name",
    "_metadata.file_size AS file_bytes",
    "_metadata.file_modification_time AS file_changed_at",
]
# Spark only detects the compression codec from a lowercase file extension.
_IS_CSV = "_metadata.file_name RLIKE " + literal(
    r"\.(?i:csv)(?:\.(?:gz|bz2|deflate|lz4|snappy|zst))?\z"
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_AMOUNT_PATTERN = r"\A-?[0-9]++(?:\.[0-9]{1,2})?\z"


@dataclass(frozen=True)
class CsvLayout:
    """Layout of a CSV feed: its ordered header names and the typed columns they map to."""

    name: str
    header: tuple[str, ...]
    columns: ColumnTypes

    def __post_init__(self) -> None:
        if len(self.header) != len(self.columns):
            raise ValueError(
                f"{len(self.header)} header names for {len(self.columns)} columns"
            )


def list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List a directory's non-empty files with their ``FILE_COLUMNS`` and an extension-based ``is_csv`` flag."""
    files_df = spark.read.format("binaryFile").load(input_dir).filter("length > 0")
    return files_df.selectExpr(*_FILE_METADATA_EXPRS, f"{_IS_CSV} AS is_csv")


def read_lines(
    input_dir: str, files_df: DataFrame, first_line_id: int = 1
) -> DataFrame:
    """Read the given files into rows of ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    ``files_df`` is a materialized subset of the ``list_files`` output. Files older than its oldest entry
    are not opened, and files modified since they were listed produce no rows.
    Large files are read in parallel splits. Each task numbers its own lines, and the numbers are then
    offset by the line counts of the preceding splits, so the global sort handles only one row per split.
    """
    (min_mtime,) = files_df.selectExpr(
        "coalesce(unix_micros(min(file_changed_at)), 0)"
    ).first()
    file_filter = f"{_IS_CSV} AND _metadata.file_modification_time >= timestamp_micros({min_mtime})"
    lines_df = (
        files_df.sparkSession.read.text(input_dir)
        .filter(file_filter)
        .selectExpr(
            *_FILE_METADATA_EXPRS,
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    lines_df = materialize(
        lookup_join(lines_df, files_df.select(*FILE_COLUMNS), FILE_COLUMNS, "left_semi")
    )
    split_keys = ["file_name", "split_start"]
    split_stats_df = aggregate(
        lines_df, split_keys, "count(*) AS lines", "max(serial) AS last_serial"
    )
    offsets_df = split_stats_df.selectExpr(
        *split_keys,
        "sum(lines) OVER (ORDER BY file_name, split_start) - last_serial AS to_delivery",
        "sum(lines) OVER (PARTITION BY file_name ORDER BY split_start) - last_serial AS to_file",
    )
    return lookup_join(lines_df, materialize(offsets_df), split_keys).selectExpr(
        f"serial + to_delivery + {first_line_id - 1:d} AS line_id",
        "file_name",
        "serial + to_file AS line_no",
        "line_text",
    )


def _fields_sql(num_fields: int) -> str:
    """Build SQL that splits and unquotes ``line_text``; null unless it has exactly ``num_fields`` valid fields."""
    line_pattern = literal(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    quoted_fields = (
        f"regexp_extract_all(line_text || ',', {literal(f'({_FIELD_PATTERN}),')})"
    )
    unquote = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    comma_count = "octet_length(line_text) - octet_length(replace(line_text, ','))"
    return f"""CASE
        WHEN NOT contains(line_text, '"') THEN if({comma_count} = {num_fields - 1}, split(line_text, ','), NULL)
        WHEN line_text RLIKE {line_pattern} THEN transform({quoted_fields}, field -> {unquote}) END"""


def parse_lines(
    lines_df: DataFrame, layout: CsvLayout, headers_df: DataFrame | None = None
) -> DataFrame:
    """Parse lines into the layout's typed columns and a ``status``, skipping headers and empty lines.

    ``NULL`` and empty numeric fields become null, while empty strings stay ``''``. The status is ``bad_shape``
    unless the line has exactly the layout's fields, and ``bad_number`` if a number is malformed or overflows
    its type. All typed columns are null for rejected lines.

    Fields are mapped by position, except for files listed in the materialized ``headers_df``, which are mapped
    by name. If such a file has an unrecognized header, all of its lines are marked ``bad_header``.
    """
    value_exprs, error_conditions = [], ["false"]
    for position, (name, data_type) in enumerate(layout.columns.items()):
        field, column = (
            f"_fields[coalesce(positions[{position}], {position})]",
            identifier(name),
        )
        if data_type == "string":
            value_exprs.append(f"nullif({field}, '{NULL_TEXT}') AS {column}")
        else:
            pattern = literal(
                _AMOUNT_PATTERN if data_type.startswith("decimal") else _INTEGER_PATTERN
            )
            value_exprs.append(
                f"if({field} RLIKE {pattern}, try_cast({field} AS {data_type}), NULL) AS {column}"
            )
            error_conditions.append(
                f"({column} IS NULL AND {field} NOT IN ('', '{NULL_TEXT}'))"
            )
    status_expr = f"""CASE WHEN NOT header_ok THEN '{BAD_HEADER}' WHEN _fields IS NULL THEN '{BAD_SHAPE}'
        WHEN {' OR '.join(error_conditions)} THEN '{BAD_NUMBER}'"""

    records_df = spread(lines_df.filter("line_text <> ''"))
    if headers_df is None or headers_df.isEmpty():
        records_df = records_df.selectExpr(
            "*", "true AS header_ok", "cast(NULL AS array<int>) AS positions"
        )
    else:
        records_df = lookup_join(
            records_df,
            headers_df.select("file_name", "header_ok", "positions"),
            ["file_name"],
        )
    # Keep the first line if it is not a recognized header, since it may be a data record.
    records_df = records_df.filter("line_no <> 1 OR NOT header_ok")
    # Use a generator so the split runs once per line; filter pushdown would duplicate a plain column expression.
    split_df = records_df.selectExpr(
        "*", f"explode(array({_fields_sql(len(layout.columns))})) AS _fields"
    )
    typed_df = split_df.selectExpr("*", *value_exprs).selectExpr(
        "*", f"{status_expr} ELSE '{LOADED}' END AS status"
    )
    output_exprs = [
        f"if(status = '{LOADED}', {column}, NULL) AS {column}"
        for column in map(identifier, layout.columns)
    ]
    return typed_df.selectExpr(*lines_df.columns, "status", *output_exprs)


def read_headers(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each file's first ``line_id`` and ``header_ok``, true if that line has exactly the layout's field names.

    Matching ignores order, case and surrounding spaces. ``positions`` holds the index of each field,
    or null if the header is invalid or already in layout order.
    """
    num_fields = len(layout.header)
    names_expr = (
        f"transform({_fields_sql(num_fields)}, name -> lower(trim(name))) AS names"
    )
    positions = f"array({', '.join(f'int(array_position(names, {literal(name.lower())})) - 1' for name in layout.header)})"
    first_lines_df = lines_df.filter("line_no = 1").selectExpr(
        "file_name", "line_id", names_expr
    )
    headers_df = aggregate(
        first_lines_df,
        ["file_name"],
        "min(line_id) AS line_id",
        f"min_by({positions}, line_id) AS found",
    )
    return headers_df.selectExpr(
        "file_name",
        "line_id",
        "(array_min(found) >= 0) IS TRUE AS header_ok",
        f"if(header_ok, nullif(found, sequence(0, {num_fields - 1})), NULL) AS positions",
    )


def write_csv(df: DataFrame, layout: CsvLayout, output_dir: str) -> None:
    """Write ``df`` to a new directory as CSV in the given layout. Fails if any value contains a line break."""
    field_exprs = [
        f"if({column} RLIKE '[\\r\\n]', raise_error('line break in a CSV field'), {column}) AS {identifier(header_name)}"
        for column, header_name in zip(map(identifier, layout.columns), layout.header)
    ]
    df.selectExpr(*field_exprs).write.csv(
        output_dir,
        header=True,
        escape='"',
        nullValue=NULL_TEXT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
