"""Fuzzy matching and entity resolution queries for company names."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs import repairs
from tablewash.plans import company_identity, company_names
from tablewash.sources.scratch import new_scratch_path
from tablewash.sources.tables import read_table


def sorted_company_list(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct raw company names, numbered in collation order."""
    return company_names.sorted_company_list(read_table(spark, source, "layoffs_raw"))


def lookalike_companies(spark: SparkSession, source: str) -> DataFrame:
    """Find raw name pairs where one is a whole-word prefix of the other, flagging a shared location or industry."""
    return company_names.lookalike_companies(read_table(spark, source, "layoffs_raw"))


def misspelled_companies(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of raw company names with an edit distance of 1."""
    return company_names.misspelled_companies(read_table(spark, source, "layoffs_raw"))


def company_name_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Propose a canonical name for each connected component of raw names linked by an edit distance of 1."""
    return company_names.company_name_clusters(read_table(spark, source, "layoffs_raw"))


def company_match_evidence(spark: SparkSession, source: str) -> DataFrame:
    """Return the evidence for or against matching each pair of similar raw or historical company names."""
    return company_identity.match_evidence(repairs.read_name_evidence(spark, source))


def resolve_company_identity(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each raw or historical name to a company identity."""
    return company_identity.resolve_identities(
        repairs.read_name_evidence(spark, source)
    )


def layoffs_by_identity(spark: SparkSession, source: str) -> DataFrame:
    """Compare company report metrics before and after entity resolution to measure inflation from misspellings."""
    return repairs.report_by_identity(spark, source, new_scratch_path(spark)).read(
        repairs.INFLATION_TABLE
    )
