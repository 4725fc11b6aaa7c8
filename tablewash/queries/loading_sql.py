"""DuckDB SQL equivalents of the ingestion, cloning and staging queries."""

from tablewash.operators.schema import ColumnTypes
from tablewash.queries.common_sql import DUPLICATE_KEYS_SQL, LAYOFF_SELECT_LIST
from tablewash.queries.layoff_jobs_sql import standardized
from tablewash.sources.tables import LAYOFF_FIELDS, RETAIL_FIELDS

_NINE_FIELD_CSV_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 9) + "$"


def _line_outcomes_sql(table: str, columns: ColumnTypes) -> str:
    text_exprs = []
    cast_exprs = []
    error_conditions = []
    for position, (name, data_type) in enumerate(columns.items(), 1):
        field = f"regexp_extract(line_text, '{_NINE_FIELD_CSV_PATTERN}', {position})"
        text_expr = f"""nullif(if({field} LIKE '"%', replace({field}[2:-2], '""', '"'), {field}), 'NULL')"""
        if data_type != "string":
            text_expr = f"nullif({text_expr}, '')"
            numeric_pattern = (
                r"-?\d+(\.\d\d?)?" if data_type.startswith("decimal") else r"-?\d+"
            )
            valid_condition = f"regexp_full_match({name}, '{numeric_pattern}') AND try_cast({name} AS {data_type}) IS NOT NULL"
            error_conditions.append(f"({name} IS NOT NULL AND NOT ({valid_condition}))")
        text_exprs.append(f"{text_expr} AS {name}")
        cast_exprs.append(
            f"if(status = 'loaded', try_cast({name} AS {data_type}), NULL) AS {name}"
        )
    return f"""
    WITH fields AS (
        SELECT line_id, line_text, {", ".join(text_exprs)} FROM {table} WHERE line_no <> 1 AND line_text <> ''
    ), judged AS (
        SELECT *, CASE WHEN NOT regexp_full_match(line_text, '{_NINE_FIELD_CSV_PATTERN}') THEN 'bad_shape'
                       WHEN {" OR ".join(error_conditions)} THEN 'bad_number' ELSE 'loaded' END AS status
        FROM fields
    )
    SELECT line_id, status, {", ".join(cast_exprs)} FROM judged
    """


INGEST_LAYOFFS_CSV = _line_outcomes_sql("layoffs_lines", LAYOFF_FIELDS)

INGEST_RETAIL_CSV = _line_outcomes_sql("retail_lines", RETAIL_FIELDS)

SCAN_TABLE = "SELECT * FROM layoffs_raw"

CLONE_TABLE = "SELECT * FROM retail_raw"

CLONE_LIKE_INSERT = SCAN_TABLE

INSERT_TYPED = standardized(SCAN_TABLE)

NUMBER_DUPLICATES = f"""
SELECT row_number() OVER (PARTITION BY {DUPLICATE_KEYS_SQL} ORDER BY src_id) AS id, {LAYOFF_SELECT_LIST} FROM layoffs_raw
"""
