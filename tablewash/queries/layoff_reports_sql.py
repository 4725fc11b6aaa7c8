"""DuckDB SQL equivalents of the layoff reports."""

from tablewash.queries.common_sql import key, percent, ratio

_LAYOFF_SUM = "sum(total_laid_off)::BIGINT AS total_layoffs"
_COMPANY_COUNT = f"count(DISTINCT {key('company')})"

LAYOFFS_PER_YEAR = f"""
SELECT year(event_date)::INT AS the_year, {_LAYOFF_SUM} FROM layoffs_history WHERE event_date IS NOT NULL GROUP BY 1
"""

LAYOFF_SHARE_BY_MONTH = f"""
SELECT *, {percent("total_layoffs", "sum(total_layoffs) OVER ()", 0)} AS percentage
FROM (SELECT strftime(event_date, '%Y-%m') AS the_month_year, {_LAYOFF_SUM}
      FROM layoffs_history WHERE event_date IS NOT NULL GROUP BY 1)
"""

TOTAL_COMPANIES = f"SELECT {_COMPANY_COUNT} AS total_companies FROM layoffs_history"

TOTAL_LAYOFFS = f"SELECT {_LAYOFF_SUM} FROM layoffs_history"

LAYOFF_SHARE_BY_INDUSTRY = f"""
SELECT *, {percent("total_layoffs", "sum(total_layoffs) OVER ()", 0)} AS percentange
FROM (SELECT min(industry) AS industry, {_LAYOFF_SUM}
      FROM layoffs_history WHERE total_laid_off IS NOT NULL GROUP BY {key("industry")})
"""


def _company_share_sql(by: str) -> str:
    return f"""
    SELECT *, {percent("num_of_companies", TOTAL_COMPANIES, 0)} AS percentange_of_companies
    FROM (SELECT min({by}) AS {by}, {_COMPANY_COUNT} AS num_of_companies FROM layoffs_history GROUP BY {key(by)})
    """


COMPANY_SHARE_BY_COUNTRY = _company_share_sql("country")

COMPANY_SHARE_BY_INDUSTRY = _company_share_sql("industry")

INDUSTRY_FUNDING_RANK = f"""
SELECT *, {ratio("total_funds", "num_of_companies", 0)}::BIGINT AS avg_funds,
       dense_rank() OVER (ORDER BY avg_funds DESC NULLS LAST) AS avg_funds_rank
FROM (SELECT min(industry) AS industry, {_COMPANY_COUNT} AS num_of_companies,
             sum(funds_raised_millions)::BIGINT AS total_funds
      FROM layoffs_history GROUP BY {key("industry")})
"""

COMPANY_LAYOFF_RANK = f"""
SELECT *, {percent("total_layoffs", TOTAL_LAYOFFS, 4)} AS percentage,
       dense_rank() OVER (ORDER BY total_layoffs DESC NULLS LAST) AS layoff_rank
FROM (SELECT min(company) AS company, count(*) AS num_of_events, {_LAYOFF_SUM}
      FROM layoffs_history WHERE company IS NOT NULL GROUP BY {key("company")})
"""

INDUSTRY_SHARE_BY_YEAR = f"""
SELECT *, {percent("total_layoffs", "sum(total_layoffs) OVER (PARTITION BY the_year)", 2)} AS percentage,
       dense_rank() OVER (PARTITION BY the_year ORDER BY total_layoffs DESC) AS rank_in_year
FROM (SELECT year(event_date)::INT AS the_year, min(industry) AS industry, {_COMPANY_COUNT} AS num_of_companies, {_LAYOFF_SUM}
      FROM layoffs_history WHERE event_date IS NOT NULL AND total_laid_off IS NOT NULL GROUP BY 1, {key("industry")})
"""
