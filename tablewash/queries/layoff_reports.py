"""Reports on the layoff history table. See ``plans.layoff_reports`` for the business logic."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.plans import layoff_reports as reports
from tablewash.sources.tables import read_table


def _read_layoffs_history(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "layoffs_history")


def layoffs_per_year(spark: SparkSession, source: str) -> DataFrame:
    """Return total layoffs per calendar year."""
    return reports.layoffs_per_year(_read_layoffs_history(spark, source))


def layoff_share_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Return each month's layoffs and percentage of the total, excluding undated events."""
    return reports.layoff_share_by_month(_read_layoffs_history(spark, source))


def total_companies(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct companies with layoffs."""
    return reports.total_companies(_read_layoffs_history(spark, source))


def total_layoffs(spark: SparkSession, source: str) -> DataFrame:
    """Return the total number of people laid off."""
    return reports.total_layoffs(_read_layoffs_history(spark, source))


def layoff_share_by_industry(spark: SparkSession, source: str) -> DataFrame:
    """Return each industry's layoffs and percentage of the total."""
    return reports.layoff_share_by_industry(_read_layoffs_history(spark, source))


def company_share_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Return each country's distinct company count and percentage of all companies."""
    return reports.company_share_by_country(_read_layoffs_history(spark, source))


def company_share_by_industry(spark: SparkSession, source: str) -> DataFrame:
    """Return each industry's distinct company count and percentage of all companies."""
    return reports.company_share_by_industry(_read_layoffs_history(spark, source))


def industry_funding_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank industries by average funds raised per company."""
    return reports.industry_funding_rank(_read_layoffs_history(spark, source))


def company_layoff_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank all companies by total layoffs."""
    return reports.company_layoff_rank(_read_layoffs_history(spark, source))


def industry_share_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Return each industry's layoff share and rank within each year."""
    return reports.industry_share_by_year(_read_layoffs_history(spark, source))
