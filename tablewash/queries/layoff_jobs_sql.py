"""DuckDB SQL equivalents of the layoff jobs."""

from tablewash.queries import layoff_reports_sql as reports
from tablewash.queries.common_sql import (
    DUPLICATE_KEYS_SQL,
    EVENT_SELECT_LIST,
    LAYOFF_SELECT_LIST,
    has_prefix,
    key,
    unpivot_reports_sql,
    union_all,
    us_date,
)

_HAS_MEASURE = "total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL"

DEDUPLICATED = f"""
SELECT {LAYOFF_SELECT_LIST} FROM layoffs_raw WHERE src_id IN (SELECT min(src_id) FROM layoffs_raw GROUP BY {DUPLICATE_KEYS_SQL})
"""


def standardized(subquery: str) -> str:
    return f"""
    SELECT src_id, trim(company, ' ') AS company, trim(location, ' ') AS location,
           CASE WHEN {has_prefix("industry", "Crypto")} THEN 'Crypto Currency'
                WHEN industry <> '' THEN trim(industry, ' ') END AS industry,
           total_laid_off, percentage_laid_off, {us_date("date_text")} AS event_date, trim(stage, ' ') AS stage,
           trim(rtrim(country, '.'), ' ') AS country, funds_raised_millions
    FROM ({subquery})
    """


def override_industries_sql(subquery: str) -> str:
    return f"""
    SELECT r.* REPLACE (coalesce(o.industry, r.industry) AS industry)
    FROM ({subquery}) r LEFT JOIN (
        SELECT {key("company")} AS listed, arg_max(industry, override_id) AS industry FROM industry_overrides GROUP BY 1
    ) o ON o.listed = {key("r.company")}
    """


def repaired(subquery: str) -> str:
    return f"""
    SELECT r.* REPLACE (coalesce(f.location, r.location) AS location)
    FROM ({subquery}) r LEFT JOIN (
        SELECT {key("old_value")} AS listed, arg_max(new_value, fix_id) AS location FROM location_fixes GROUP BY 1
    ) f ON f.listed = {key("r.location")}
    """


def apply_corrections_sql(subquery: str) -> str:
    return f"SELECT * FROM ({repaired(override_industries_sql(subquery))}) WHERE {_HAS_MEASURE}"


_IMPUTED = f"""
SELECT * REPLACE (coalesce(industry, if(company || location IS NULL, NULL, min(industry) OVER peers)) AS industry)
FROM ({standardized(DEDUPLICATED)}) WINDOW peers AS (PARTITION BY {key("company", "location")})
"""

CLEAN_LAYOFFS = apply_corrections_sql(_IMPUTED)

_STAGES = {
    "staged": "FROM layoffs_raw",
    "deduplicated": DEDUPLICATED,
    "standardized": standardized(DEDUPLICATED),
    "imputed": override_industries_sql(_IMPUTED),
    "published": CLEAN_LAYOFFS,
}
_STAGE_COUNTS = union_all(
    f"""SELECT {stage_no} AS stage_no, '{stage_name}' AS stage_name, count(*) AS row_count,
               count(*) - count(industry) AS null_industries, sum(total_laid_off)::BIGINT AS total_layoffs
        FROM ({subquery})"""
    for stage_no, (stage_name, subquery) in enumerate(_STAGES.items(), 1)
)

CLEAN_LAYOFFS_RESUME = f"""
SELECT stage_no, stage_name, row_count,
       lag(row_count, 1, row_count) OVER (ORDER BY stage_no) - row_count AS rows_removed,
       null_industries, total_layoffs
FROM ({_STAGE_COUNTS})
"""

_REPORTS = {
    "layoffs_per_year": (reports.LAYOFFS_PER_YEAR, "the_year"),
    "layoff_share_by_month": (reports.LAYOFF_SHARE_BY_MONTH, "the_month_year"),
    "total_companies": (reports.TOTAL_COMPANIES, ""),
    "total_layoffs": (reports.TOTAL_LAYOFFS, ""),
    "layoff_share_by_industry": (reports.LAYOFF_SHARE_BY_INDUSTRY, "industry"),
    "company_share_by_country": (reports.COMPANY_SHARE_BY_COUNTRY, "country"),
    "company_share_by_industry": (reports.COMPANY_SHARE_BY_INDUSTRY, "industry"),
    "industry_funding_rank": (reports.INDUSTRY_FUNDING_RANK, "industry"),
}

LAYOFFS_REPORT_JOB = unpivot_reports_sql(_REPORTS, ["label"], "BIGINT")

LAYOFFS_IMPORT_TO_REPORTS = f"WITH layoffs_history AS MATERIALIZED ({CLEAN_LAYOFFS}) FROM ({LAYOFFS_REPORT_JOB})"

_EVENT_KEY = f"row({key('company', 'location')}, event_date)::VARCHAR"

MERGE_LAYOFFS_HISTORY = f"""
WITH incoming AS (SELECT {EVENT_SELECT_LIST}, {_EVENT_KEY} AS event FROM ({CLEAN_LAYOFFS})),
     earlier AS (SELECT {EVENT_SELECT_LIST}, {_EVENT_KEY} AS event FROM layoffs_history)
SELECT {EVENT_SELECT_LIST}, 'kept' AS origin FROM earlier WHERE event NOT IN (SELECT event FROM incoming)
UNION ALL
SELECT {EVENT_SELECT_LIST}, if(event IN (SELECT event FROM earlier), 'revised', 'new') FROM incoming
"""

APPLY_CORRECTIONS = f"""
SELECT {EVENT_SELECT_LIST}, industry IS DISTINCT FROM old_industry OR location IS DISTINCT FROM old_location AS changed
FROM ({repaired(override_industries_sql("SELECT *, industry AS old_industry, location AS old_location FROM layoffs_history"))})
"""

_CHANGED_VALUES = union_all(
    f"""SELECT src_id, '{column}', 'changed', r.{column}, c.{column}
        FROM layoffs_raw r JOIN clean c USING (src_id) WHERE r.{column} IS DISTINCT FROM c.{column}"""
    for column in ("company", "location", "industry", "stage", "country")
)

CLEANING_CHANGE_LOG = f"""
WITH clean AS MATERIALIZED ({CLEAN_LAYOFFS})
SELECT src_id, '*' AS column_name,
       if(src_id IN (SELECT src_id FROM ({DEDUPLICATED})), 'no_measure', 'duplicate') AS outcome,
       NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM layoffs_raw ANTI JOIN clean USING (src_id)
UNION ALL {_CHANGED_VALUES}
"""

RESIDUAL_DUPLICATES = f"""
SELECT min(src_id) AS first_src_id, max(src_id) AS last_src_id, count(*) AS copies,
       first(company ORDER BY src_id) AS company, event_date, total_laid_off * (count(*) - 1) AS overcounted_layoffs
FROM ({CLEAN_LAYOFFS}) GROUP BY {DUPLICATE_KEYS_SQL}, event_date HAVING count(*) > 1
"""

# Zero-pad the integer and fractional parts to a common width so that string comparison matches numeric order.
TYPE_PERCENTAGES = rf"""
WITH parts AS (
    SELECT *, trim(percentage_laid_off, ' ') AS text, regexp_extract(text, '\d+') AS whole,
           regexp_extract(text, '\.(\d+)', 1) AS places, if(text LIKE '%\%' ESCAPE '\', 2, 0) AS shift,
           length(text)::INT + 8 AS width
    FROM layoffs_history
), judged AS (
    SELECT *, lpad(whole, width + shift, '0') || rpad(places, width - shift, '0') AS digits,
           CASE WHEN text IS NULL OR text = '' THEN 'missing'
                WHEN NOT regexp_full_match(text, '-?\d+(\.\d+)?%?') THEN 'unreadable'
                WHEN digits > lpad(if(text LIKE '-%', '0', '1'), width, '0') || repeat('0', width) THEN 'out_of_range'
                WHEN shift = 2 THEN 'percent' ELSE 'fraction' END AS percentage_status
    FROM parts
)
SELECT {EVENT_SELECT_LIST},
       (CASE WHEN percentage_status IN ('percent', 'fraction')
             THEN (substr(digits, width, 8)::INT + 5) // 10 * 0.000001 END)::DECIMAL(7, 6) AS fraction_laid_off,
       percentage_status
FROM judged
"""

REPAIR_COUNTRIES = f"""
WITH keyed AS (
    SELECT *, if(location <> '' AND country <> '', {key("location")}, NULL) AS place, {key("country")} AS land
    FROM layoffs_history
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY place, land) AS votes, count(*) OVER (PARTITION BY place, country) AS uses
    FROM keyed
), judged AS (
    SELECT *, first(country) OVER (PARTITION BY place ORDER BY votes DESC, uses DESC, country) AS usual,
           first(land) OVER (PARTITION BY place ORDER BY votes DESC, land) AS first_leader,
           first(land) OVER (PARTITION BY place ORDER BY votes DESC, land DESC) AS last_leader,
           CASE WHEN place IS NULL THEN 'unchecked' WHEN first_leader <> last_leader THEN 'ambiguous'
                WHEN land = first_leader THEN 'consistent' ELSE 'repaired' END AS country_status,
           if(country_status = 'repaired', country, NULL) AS old_country
    FROM counted
)
SELECT {EVENT_SELECT_LIST}, old_country, country_status
FROM (SELECT * REPLACE (if(country_status = 'repaired', usual, country) AS country) FROM judged)
"""
