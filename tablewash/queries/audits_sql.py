"""DuckDB reference SQL for the audit queries."""

from tablewash.queries.common_sql import (
    DUPLICATE_KEYS_SQL,
    LAYOFF_SELECT_LIST,
    has_prefix,
    iso_date,
    key,
    percent,
    union_all,
    us_date,
)

_LAYOFF_LABEL_COLUMNS = ["company", "location", "industry", "stage", "country"]
_LAYOFF_TEXT_COLUMNS = [*_LAYOFF_LABEL_COLUMNS, "percentage_laid_off", "date_text"]
_MEASURE_COLUMNS = ["total_laid_off", "percentage_laid_off", "funds_raised_millions"]

DESCRIBE_COLUMNS = """
SELECT table_name, ordinal_position::INT AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name IN ('layoffs_raw', 'layoffs_history', 'retail_raw')
"""

MISTYPED_COLUMNS = union_all(
    rf"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(nullif({column}, '')) AS filled_values,
                count(*) FILTER (regexp_full_match({column}, '-?\d+(\.\d+)?')) AS number_values,
                count(coalesce({us_date(column)}, {iso_date(column)})) AS date_values,
                CASE WHEN date_values > 0 AND date_values >= 0.95 * filled_values THEN 'date'
                     WHEN number_values > 0 AND number_values >= 0.95 * filled_values THEN 'number'
                     ELSE 'text' END AS suggested_type
         FROM {table}"""
    for table, columns in {
        "layoffs_raw": _LAYOFF_TEXT_COLUMNS,
        "retail_raw": ["date_text", "customer_id", "gender", "product_category"],
    }.items()
    for column in columns
)

DISTINCT_VALUES = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, min({column}) AS column_value,
               count(*) AS row_count, count(DISTINCT {column}) AS spellings
        FROM {table} GROUP BY {key(column)}"""
    for table, columns in {
        "layoffs_raw": _LAYOFF_LABEL_COLUMNS,
        "retail_raw": ["gender", "product_category"],
    }.items()
    for column in columns
)

DATE_PARSE_AUDIT = union_all(
    f"""SELECT '{table}' AS table_name, date_text, {parse("date_text")} AS parsed_date, count(*) AS row_count
        FROM {table} GROUP BY date_text"""
    for table, parse in {"layoffs_raw": us_date, "retail_raw": iso_date}.items()
)

TRIM_AUDIT = union_all(
    f"""SELECT '{column}' AS column_name, {column} AS raw_value, trim({column}, ' ') AS trimmed_value,
               raw_value <> trimmed_value AS changed, count(*) AS row_count
        FROM layoffs_raw WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column in _LAYOFF_LABEL_COLUMNS
)

PREVIEW = f"SELECT {LAYOFF_SELECT_LIST} FROM layoffs_raw ORDER BY src_id LIMIT 10"

FILTER_PREFIX = (
    f"SELECT {LAYOFF_SELECT_LIST} FROM layoffs_raw WHERE {has_prefix('company', 'Ada')}"
)

LOOKUP_COMPANIES = f"""
SELECT 'name' AS kind, entry, {LAYOFF_SELECT_LIST}
FROM (SELECT min(company) AS entry FROM industry_overrides GROUP BY {key("company")})
LEFT JOIN layoffs_raw ON {key("entry")} = {key("company")}
UNION ALL
SELECT 'prefix', entry, {LAYOFF_SELECT_LIST} FROM (SELECT 'Ada' AS entry) LEFT JOIN ({FILTER_PREFIX}) ON true
"""

FILTER_IN = f"""
SELECT {LAYOFF_SELECT_LIST} FROM layoffs_raw
WHERE {key("company")} IN (SELECT {key("company")} FROM layoffs_raw WHERE coalesce(industry, '') = '')
"""

MISSING_ROWS = union_all(
    f"SELECT '{column}' AS missing_column, {LAYOFF_SELECT_LIST} FROM layoffs_raw WHERE coalesce({column}, {sentinel}) = {sentinel}"
    for sentinel, columns in {
        "''": _LAYOFF_TEXT_COLUMNS,
        "0": ["total_laid_off", "funds_raised_millions"],
    }.items()
    for column in columns
)


def _null_stats_sql(column: str) -> str:
    return f"""'{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS missing_rows,
        {percent("missing_rows", "total_rows", 4)} AS missing_percentage,
        missing_rows > 0.7 * total_rows AS is_sparse"""


MISSING_PROFILE = union_all(
    f"SELECT {_null_stats_sql(column)} FROM layoffs_raw"
    for column in [*_MEASURE_COLUMNS, "stage", "date_text"]
)

SPARSE_COLUMNS = union_all(
    f"SELECT column_name, missing_percentage, is_sparse FROM (SELECT {_null_stats_sql(column)} FROM layoffs_history)"
    for column in [*_LAYOFF_LABEL_COLUMNS, *_MEASURE_COLUMNS, "event_date"]
)

SPARSE_COLUMNS_BY_COUNTRY = union_all(
    f"SELECT min(country) AS country, {_null_stats_sql(column)} FROM layoffs_history GROUP BY {key('country')}"
    for column in [*_MEASURE_COLUMNS, "stage", "event_date"]
)

MISSINGNESS_DEPENDENCE = union_all(
    f"""WITH cells AS (
            SELECT count(*) AS level_rows, unnest([true, false]) AS is_null,
                   unnest([count(*) - count({column}), count({column})]) AS observed
            FROM layoffs_history GROUP BY {key(factor)}
        ), margins AS (
            SELECT *, level_rows * sum(observed) OVER (PARTITION BY is_null) / sum(observed) OVER () AS expected
            FROM cells
        )
        SELECT '{column}' AS column_name, '{factor}' AS factor, count(*) // 2 AS levels,
               if(levels > 1 AND min(expected) > 0, sum((observed - expected) ** 2 / expected), NULL) AS chi_square,
               sqrt(chi_square / sum(observed)) AS cramers_v
        FROM margins"""
    for column in _MEASURE_COLUMNS
    for factor in ("stage", "country", "industry")
)

DONOR_PAIRS = f"""
WITH keyed AS (SELECT *, {key("company")} AS company_key, {key("location")} AS location_key FROM layoffs_raw)
SELECT src_id, company, location, donor_industry, donors
FROM keyed JOIN (
    SELECT company_key, location_key, min(industry) AS donor_industry, count(*) AS donors
    FROM keyed WHERE industry <> '' GROUP BY 1, 2, {key("industry")}
) USING (company_key, location_key)
WHERE coalesce(industry, '') = ''
"""

_EVENTS_WITH_MATCH_KEY = f"""
SELECT *, {" || ',' || ".join([*map(key, _LAYOFF_LABEL_COLUMNS), "total_laid_off", "funds_raised_millions"])} AS likeness
FROM layoffs_history
"""

DATE_DONOR_PAIRS = f"""
WITH events AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({_EVENTS_WITH_MATCH_KEY}))
SELECT min(d.company) AS company, min(d.location) AS location, min(d.industry) AS industry,
       min(d.total_laid_off) AS total_laid_off, min(d.stage) AS stage, min(d.country) AS country,
       min(d.funds_raised_millions) AS funds_raised_millions, d.event_date AS donor_date,
       count(DISTINCT u.row_no) AS undated_rows, count(DISTINCT d.row_no) AS donors, count(*) AS pairs
FROM events u JOIN events d USING (likeness)
WHERE u.event_date IS NULL AND d.event_date IS NOT NULL GROUP BY likeness, d.event_date
"""

HOT_DECK_DATES = f"""
SELECT * EXCLUDE (likeness, dates, earliest)
         REPLACE (coalesce(event_date, if(dates = 1, earliest, NULL)) AS event_date),
       CASE WHEN event_date IS NOT NULL THEN 'given' WHEN dates = 0 THEN 'no_donor' WHEN dates = 1 THEN 'filled'
            ELSE 'ambiguous' END AS date_status
FROM (SELECT *, if(likeness IS NULL, 0, count(DISTINCT event_date) OVER alike) AS dates,
             min(event_date) OVER alike AS earliest
      FROM ({_EVENTS_WITH_MATCH_KEY}) WINDOW alike AS (PARTITION BY likeness))
"""

_LOCATION_COUNTRY_COUNTS = f"""
SELECT min(location) AS location, min(country) AS country, count(*) AS row_count
FROM events WHERE location IS NOT NULL AND country IS NOT NULL GROUP BY {key("location", "country")}
"""
_FAILED_ROWS = {
    "validity": f"SELECT count(date_text) - count({us_date('date_text')}) FROM layoffs_raw",
    "uniqueness": f"SELECT count(*) - count(DISTINCT row({DUPLICATE_KEYS_SQL})) FROM layoffs_raw",
    "completeness": "SELECT count(*) - count(nullif(industry, '')) FROM layoffs_raw",
    "unneeded": "SELECT count(*) FROM layoffs_raw WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL",
    "consistency": f"""
        WITH events AS (FROM layoffs_raw)
        SELECT coalesce(sum(row_count), 0)::BIGINT
        FROM (FROM ({_LOCATION_COUNTRY_COUNTS}) QUALIFY row_number() OVER (PARTITION BY {key("location")} ORDER BY row_count DESC) > 1)
    """,
}

LAYOFFS_QUALITY_SCORECARD = union_all(
    f"""SELECT *, {percent("failed_rows", "total_rows", 4)} AS failed_percentage
        FROM (SELECT '{name}' AS check_name, ({count_sql}) AS failed_rows, count(*) AS total_rows FROM layoffs_raw)"""
    for name, count_sql in _FAILED_ROWS.items()
)

DISTINCT_PAIRS = f"""
SELECT min(country) AS country, min(location) AS location FROM layoffs_history GROUP BY {key("country", "location")}
"""

LOCATION_COUNTRY_CONFLICTS = f"""
WITH events AS (FROM layoffs_history)
SELECT *, {percent("row_count", "sum(row_count) OVER town", 2)} AS percentage,
       row_count = max(row_count) OVER town AS is_usual
FROM ({_LOCATION_COUNTRY_COUNTS}) WINDOW town AS (PARTITION BY {key("location")}) QUALIFY count(*) OVER town > 1
"""

_WINDOWS_1252_BYTES = ", ".join(
    f"{ord(char)}: '{byte:02x}'"
    for byte in range(256)
    if (char := bytes([byte]).decode("cp1252", "ignore"))
)

GARBLED_LOCATIONS = f"""
WITH locations AS (
    SELECT trim(location, ' ') AS location, count(*) AS row_count FROM layoffs_raw GROUP BY 1
), encoded AS (
    SELECT *, [MAP {{{_WINDOWS_1252_BYTES}}}[unicode(c)] FOR c IN regexp_extract_all(location, '(?s).')] AS bytes
    FROM locations
)
SELECT location, try(decode(unhex(array_to_string(bytes, '')))) AS proposed_value, row_count
FROM encoded
WHERE list_count(bytes) = len(bytes) AND proposed_value <> location
  AND {key("location")} NOT IN (SELECT {key("old_value")} FROM location_fixes)
"""
