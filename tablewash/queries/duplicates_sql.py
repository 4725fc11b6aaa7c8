"""DuckDB SQL equivalents of the duplicate detection and deduplication queries."""

from tablewash.queries.common_sql import (
    DUPLICATE_KEYS_SQL,
    LAYOFF_SELECT_LIST,
    key,
    us_date,
)
from tablewash.queries.layoff_jobs_sql import DEDUPLICATED

FIND_DUPLICATES = f"""
SELECT row_number() OVER copies AS id, src_id, first(src_id) OVER copies AS kept_src_id, * EXCLUDE (src_id, loaded_at)
FROM layoffs_raw WINDOW copies AS (PARTITION BY {DUPLICATE_KEYS_SQL} ORDER BY src_id) QUALIFY id > 1
"""

DROP_DUPLICATES = DEDUPLICATED

DROP_DUPLICATES_DATED = f"""
SELECT {LAYOFF_SELECT_LIST} FROM layoffs_raw
QUALIFY src_id = min(src_id) OVER (PARTITION BY {DUPLICATE_KEYS_SQL}, {key("date_text")})
"""

RECONCILE_COUNTS = f"""
SELECT *, rows_before - rows_removed = rows_after AS balanced
FROM (SELECT (SELECT count(*) FROM layoffs_raw) AS rows_before,
             (SELECT count(*) FROM ({FIND_DUPLICATES})) AS rows_removed,
             (SELECT count(*) FROM ({DEDUPLICATED})) AS rows_after)
"""

DUPLICATE_DATE_CONFLICTS = f"""
SELECT min(src_id) AS kept_src_id, count(*) AS copies, count(DISTINCT event_date) AS num_of_dates,
       min(event_date) AS first_date, max(event_date) AS last_date,
       total_laid_off * (num_of_dates - 1) AS layoffs_at_stake
FROM (SELECT *, {us_date("date_text")} AS event_date FROM layoffs_raw)
GROUP BY {DUPLICATE_KEYS_SQL} HAVING num_of_dates > 1
"""
