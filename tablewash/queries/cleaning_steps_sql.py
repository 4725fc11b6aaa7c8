"""DuckDB reference SQL for the individual cleaning steps."""

from tablewash.queries.common_sql import AGE_GROUP, has_prefix, iso_date, key, us_date
from tablewash.queries.layoff_jobs_sql import override_industries_sql, repaired

_CANONICAL_INDUSTRY = (
    f"if({has_prefix('industry', 'Crypto')}, 'Crypto Currency', industry)"
)

TRIM_COLUMNS = "SELECT src_id, trim(COLUMNS('company|location|industry|stage|country'), ' ') FROM layoffs_raw"

STRIP_TRAILING = (
    "SELECT src_id, country, rtrim(country, '.') AS stripped FROM layoffs_raw"
)

CANONICALIZE_PREFIX = (
    f"SELECT src_id, industry, {_CANONICAL_INDUSTRY} AS canonical FROM layoffs_raw"
)

BLANK_TO_NULL = "SELECT src_id, nullif(industry, '') AS industry FROM layoffs_raw"

PARSE_DATE_US = (
    f"SELECT src_id, date_text, {us_date('date_text')} AS event_date FROM layoffs_raw"
)

OVERRIDE_BY_KEY = override_industries_sql(
    "SELECT src_id, company, industry FROM layoffs_raw"
)

REPLACE_VALUES = repaired("SELECT src_id, location FROM layoffs_raw")

DROP_ROWS_ALL_NULL = "SELECT * FROM layoffs_raw WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL"

IMPUTE_FROM_PEERS = f"""
SELECT * REPLACE (coalesce(industry, if(company || location IS NULL, NULL, min(industry) OVER peers)) AS industry)
FROM layoffs_history WINDOW peers AS (PARTITION BY {key("company", "location")})
"""

UPDATE_WHERE = (
    f"SELECT * REPLACE ({_CANONICAL_INDUSTRY} AS industry) FROM layoffs_history"
)

DELETE_WHERE = (
    "SELECT * FROM layoffs_history WHERE total_laid_off IS NULL OR total_laid_off >= 0"
)

PARSE_DATE_ISO = f"SELECT transaction_id, date_text, {iso_date('date_text')} AS sale_date FROM retail_raw"

RETYPE_COLUMN = f"""SELECT * REPLACE ({iso_date("split_part(trim(date_text), ' ', 1)")} AS date_text) FROM retail_raw"""

BUCKETIZE = f"SELECT transaction_id, age, {AGE_GROUP} AS age_group FROM retail_raw"

ADD_COLUMN = f"SELECT *, {iso_date('date_text')} AS sale_date FROM retail_raw"

DROP_COLUMNS = "SELECT * EXCLUDE (date_text, loaded_at) FROM retail_raw"

RENAME_COLUMNS = (
    "SELECT * RENAME (product_category AS product_catagory) FROM retail_raw"
)
