"""DuckDB SQL equivalent of the column profiling query for the published tables."""

from tablewash.queries.common_sql import EVENT_SELECT_LIST, key, union_all
from tablewash.queries.layoff_jobs_sql import CLEAN_LAYOFFS
from tablewash.queries.retail_sql import PREPARE_RETAIL

_COLUMNS = {
    "layoffs_clean": f"src_id, {EVENT_SELECT_LIST}",
    "retail_prepared": (
        "transaction_id, customer_id, gender, age, product_catagory, quantity, price_per_unit, total_amount,"
        " sale_date, age_group"
    ),
}
_PROFILES = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position, count(*) AS row_count,
               count(*) - count({column}) AS null_rows, count(DISTINCT {key(f"{column}::VARCHAR")}) AS distinct_values
        FROM {table}"""
    for table, columns in _COLUMNS.items()
    for position, column in enumerate(columns.split(", "), 1)
)

PUBLISH_NAMED_TABLES = f"""
WITH layoffs_clean AS MATERIALIZED ({CLEAN_LAYOFFS}), retail_prepared AS MATERIALIZED ({PREPARE_RETAIL})
FROM ({_PROFILES})
"""
