"""DuckDB SQL queries that compute the final results of the streaming jobs."""

from tablewash.queries.common_sql import (
    DUPLICATE_KEYS_SQL,
    EXPECTED_TOTAL,
    LAYOFF_SELECT_LIST,
    key,
    percent,
    us_date,
)
from tablewash.queries.layoff_jobs_sql import apply_corrections_sql, standardized

STREAM_STANDARDIZE_LAYOFFS = apply_corrections_sql(standardized("FROM layoffs_raw"))

STREAM_DEDUP_LAYOFFS = f"""
SELECT {LAYOFF_SELECT_LIST}, count(*) OVER alike AS copies
FROM layoffs_raw WINDOW alike AS (PARTITION BY {DUPLICATE_KEYS_SQL}) QUALIFY src_id = min(src_id) OVER alike
"""

STREAM_INDUSTRY_BACKFILL = f"""
SELECT src_id, company, location,
       CASE WHEN company IS NOT NULL AND location IS NOT NULL
            THEN min(industry) OVER (PARTITION BY {key("company", "location")}) END AS filled_industry
FROM (SELECT src_id, trim(company, ' ') AS company, trim(location, ' ') AS location,
             nullif(trim(industry, ' '), '') AS industry
      FROM layoffs_raw)
QUALIFY industry IS NULL
"""

STREAM_LAYOFF_SHARE_BY_MONTH = f"""
SELECT *, {percent("total_layoffs", "sum(total_layoffs) OVER ()", 0)} AS percentage
FROM (SELECT strftime(event_date, '%Y-%m') AS the_month_year, count(*) AS num_of_events,
             count(*) FILTER (loaded_at::DATE > event_date + 7) AS late_events,
             sum(total_laid_off)::BIGINT AS total_layoffs
      FROM (SELECT *, {us_date("date_text")} AS event_date FROM layoffs_raw) WHERE event_date IS NOT NULL GROUP BY 1)
"""

STREAM_CHECK_PRODUCT = f"""
SELECT loaded_at::DATE AS load_date, count(*) AS row_count, count(*) - count(difference) AS unchecked,
       count(*) FILTER (abs(difference) > 0.01) AS mismatched,
       coalesce(sum(difference) FILTER (abs(difference) > 0.01), 0)::DECIMAL(38, 2) AS net_difference
FROM (SELECT *, total_amount - {EXPECTED_TOTAL} AS difference FROM retail_raw) GROUP BY 1
"""

STREAM_REPEAT_BUYERS = f"""
SELECT min(customer_id) AS customer_id, count(DISTINCT transaction_id) AS num_of_transactions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM retail_raw WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL
GROUP BY {key("customer_id")} HAVING num_of_transactions > 1
"""
