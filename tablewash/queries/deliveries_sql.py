"""DuckDB SQL equivalents of the recurring jobs."""

from tablewash.queries.common_sql import EXPECTED_TOTAL, key, percent
from tablewash.queries.layoff_jobs_sql import LAYOFFS_REPORT_JOB, MERGE_LAYOFFS_HISTORY
from tablewash.queries.loading_sql import INGEST_LAYOFFS_CSV, INGEST_RETAIL_CSV
from tablewash.queries.retail_sql import UPSERT_RETAIL_TRANSACTIONS

REFRESH_LAYOFFS_FROM_DELIVERIES = f"""
WITH layoffs_raw AS MATERIALIZED (SELECT line_id AS src_id, * FROM ({INGEST_LAYOFFS_CSV}) WHERE status = 'loaded'),
     merged AS MATERIALIZED ({MERGE_LAYOFFS_HISTORY}),
     b AS ({LAYOFFS_REPORT_JOB}),
     a AS (WITH layoffs_history AS (FROM merged) FROM ({LAYOFFS_REPORT_JOB}))
SELECT coalesce(a.report, b.report) AS report, coalesce(a.label, b.label) AS label,
       coalesce(a.measure, b.measure) AS measure, b.amount AS amount_before, a.amount AS amount_after
FROM b FULL JOIN a
ON a.report = b.report AND a.measure = b.measure AND {key("a.label")} IS NOT DISTINCT FROM {key("b.label")}
"""

STREAM_RETAIL_DELIVERIES = f"""
WITH lines AS (
    FROM ({INGEST_RETAIL_CSV}) WHERE transaction_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY transaction_id)
), current_rows AS (
    FROM lines UNION ALL BY NAME FROM ({UPSERT_RETAIL_TRANSACTIONS}) ANTI JOIN lines USING (transaction_id)
)
SELECT *, {percent("total", "sum(total) OVER ()", 2)} AS percentage
FROM (SELECT min(product_category) AS product_category, count(*) AS num_of_transactions, count(line_id) AS delivered,
             count(*) FILTER (abs(total_amount - {EXPECTED_TOTAL}) > 0.01) AS mismatched, sum(total_amount) AS total
      FROM current_rows GROUP BY {key("product_category")})
"""
