"""DuckDB SQL equivalents of the exploratory queries."""

from tablewash.queries.common_sql import AGE_GROUP, EXPECTED_TOTAL, key, percent, ratio

FILTER_NULL = "SELECT * FROM layoffs_history WHERE event_date IS NULL"

FILTER_ROWS = (
    "SELECT * FROM retail_raw WHERE age >= 60 AND (quantity > 1 OR price_per_unit = 0)"
)

SORT_ROWS = f"SELECT * FROM layoffs_history ORDER BY event_date DESC NULLS LAST, {key('company')} NULLS FIRST"

MONTH_KEY = "SELECT company, event_date, strftime(event_date, '%Y-%m') AS the_month_year FROM layoffs_history"

YEAR_OF = (
    "SELECT company, event_date, year(event_date)::INT AS the_year FROM layoffs_history"
)

PROJECT = f"""
SELECT transaction_id, quantity, price_per_unit, total_amount, ({EXPECTED_TOTAL})::DECIMAL(38, 2) AS expected_total
FROM retail_raw
"""

ABS_DIFF = f"SELECT transaction_id, abs(total_amount - {EXPECTED_TOTAL})::DECIMAL(38, 2) AS gap FROM retail_raw"

ROUND_EXACT = f"SELECT transaction_id, total_amount, {ratio('total_amount', '1', 0)}::BIGINT AS rounded FROM retail_raw"

EXACT_RATIO = f"""
SELECT transaction_id, price_per_unit, {ratio("total_amount", "quantity", 2)}::DECIMAL(12, 2) AS implied_price
FROM retail_raw
"""

COUNT_ROWS = f"SELECT min(stage) AS stage, count(*) AS num_of_events FROM layoffs_history GROUP BY {key('stage')}"

COUNT_DISTINCT = f"""
SELECT min(country) AS country, count(DISTINCT {key("location")}) AS num_of_locations
FROM layoffs_history GROUP BY {key("country")}
"""

SUM_BY = f"""
SELECT min(country) AS country, sum(total_laid_off)::BIGINT AS total_layoffs
FROM layoffs_history GROUP BY {key("country")}
"""

VALUE_RANGE = """
SELECT min(total_laid_off) AS minimum, max(total_laid_off) AS maximum, maximum::BIGINT - minimum AS spread
FROM layoffs_history
"""

GROUP_BY = f"""
SELECT year(event_date)::INT AS the_year, min(stage) AS stage, count(*) AS num_of_events,
       sum(total_laid_off)::BIGINT AS total_layoffs
FROM layoffs_history GROUP BY 1, {key("stage")}
"""

HAVING = f"""
SELECT min(company) AS company, count(*) AS num_of_events
FROM layoffs_history GROUP BY {key("company")} HAVING count(*) > 1
"""

DENSE_RANK_BY = f"SELECT *, dense_rank() OVER (ORDER BY total_layoffs DESC NULLS LAST) AS layoff_rank FROM ({SUM_BY})"

SHARE_WITHIN = f"""
SELECT *, {percent("num_of_events", "sum(num_of_events) OVER in_country", 2)} AS percentage
FROM (SELECT min(country) AS country, min(stage) AS stage, count(*) AS num_of_events
      FROM layoffs_history GROUP BY {key("country", "stage")})
WINDOW in_country AS (PARTITION BY {key("country")})
"""

SCALAR_TOTAL = f"""
SELECT min(country) AS country, count(*) AS undated_events,
       {percent("count(*)", "SELECT count(*) FROM layoffs_history", 4)} AS percentage
FROM layoffs_history WHERE event_date IS NULL GROUP BY {key("country")}
"""

WITH_COLLATION = f"""
SELECT min(location) AS location, count(*) AS num_of_events FROM layoffs_history GROUP BY {key("location")}
"""

_CATEGORY_AVERAGES = f"""
SELECT min(product_category) AS product_category, {ratio("sum(total_amount)", "count(total_amount)", 2)} AS average
FROM retail_raw GROUP BY {key("product_category")}
"""

AVG_BY = f"SELECT product_category, average::DOUBLE AS avg_spending FROM ({_CATEGORY_AVERAGES})"

CTE_CHAIN = f"""
WITH averages AS ({_CATEGORY_AVERAGES})
SELECT product_category, average::DOUBLE AS avg_spending,
       {percent("average", "SELECT sum(average) FROM averages", 2)} AS percentage
FROM averages
"""

JOIN_GROUP_TOTALS = f"""
SELECT *, sum(total) OVER (PARTITION BY {key("product_category")}) AS category_total
FROM (SELECT min(product_category) AS product_category, min(gender) AS gender, sum(total_amount) AS total
      FROM retail_raw WHERE product_category IS NOT NULL GROUP BY {key("product_category", "gender")})
"""

JOIN_GRAND_TOTAL = f"""
SELECT *, {percent("total", "sum(total) OVER ()", 4)} AS percentage
FROM (SELECT min(customer_id) AS customer_id, sum(total_amount) AS total FROM retail_raw GROUP BY {key("customer_id")})
"""

SORT_BY_ENUM = f"SELECT {AGE_GROUP} AS age_group, count(*) AS num_of_transactions FROM retail_raw GROUP BY 1"
