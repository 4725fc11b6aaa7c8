"""Reports on typed layoff events.

Text grouping ignores case and accents and labels each group with its minimum spelling; nulls form their own group.
Duplicate rows are counted. Column names, including ``percentange``, are kept for existing report consumers.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc, expr, lit

from tablewash.functions.dates import month_key
from tablewash.functions.matching import collation_sort_key, match_key
from tablewash.functions.numbers import exact_ratio, percent, percent_of_total
from tablewash.operators.grouping import (
    ROWS,
    aggregate,
    count_distinct_collated,
    distinct_count,
    first_flag_name,
    join_groups,
    key_of,
    flag_first_occurrences,
    summarize,
    total,
    with_distinct_count,
    with_keys,
    with_scalar,
)
from tablewash.operators.parallelism import run_concurrently
from tablewash.operators.ranking import dense_rank_desc
from tablewash.operators.reshaping import stack_reports, with_all_labels
from tablewash.operators.sketches import (
    distinct_sketch,
    summarize_sketches,
    with_match_keys,
)
from tablewash.sources.scratch import materialize

Report = Callable[[DataFrame], DataFrame]

_COMPANY_KEY = key_of("company")
_EVENT_COUNT = "_event_count"


def layoffs_per_year(events: DataFrame) -> DataFrame:
    """Return total layoffs per calendar year, earliest first. Undated events are excluded."""
    dated = events.filter("event_date IS NOT NULL").selectExpr(
        "year(event_date) AS the_year", "total_laid_off"
    )
    return aggregate(
        dated, ["the_year"], "sum(total_laid_off) AS total_layoffs"
    ).orderBy("the_year")


def layoff_share_by_month(events: DataFrame) -> DataFrame:
    """Return each month's layoffs and their share of all dated layoffs, largest share first."""
    dated = events.filter("event_date IS NOT NULL").selectExpr(
        "trunc(event_date, 'month') AS month", "total_laid_off"
    )
    monthly_totals = aggregate(dated, ["month"], "sum(total_laid_off) AS total_layoffs")
    return (
        monthly_totals.select(
            month_key("month").alias("the_month_year"), "total_layoffs"
        )
        .withColumn("percentage", percent_of_total("total_layoffs", 0))
        .orderBy(desc("percentage"), "the_month_year")
    )


def total_companies(events: DataFrame) -> DataFrame:
    """Return the exact distinct count of companies."""
    if first_flag_name(_COMPANY_KEY) in events.columns:
        return count_distinct_collated(
            events.filter(f"{first_flag_name(_COMPANY_KEY)} = 1"),
            "company",
            "total_companies",
        )
    spellings = events.select("company").distinct()
    return spellings.select(
        count_distinct(collation_sort_key("company")).alias("total_companies")
    )


def total_layoffs(events: DataFrame) -> DataFrame:
    """Return total layoffs, including undated events."""
    return events.selectExpr("sum(total_laid_off) AS total_layoffs")


def layoff_share_by_industry(events: DataFrame) -> DataFrame:
    """Return each industry's layoffs and share of the total, largest first. Omits industries with no head count."""
    return (
        summarize(
            events.filter("total_laid_off IS NOT NULL"),
            ["industry"],
            total_layoffs=total("total_laid_off"),
        )
        .selectExpr("industry", "total_layoffs")
        .withColumn("percentange", percent_of_total("total_layoffs", 0))
        .orderBy(desc("total_layoffs"))
    )


def _company_share(events: DataFrame, by: str) -> DataFrame:
    """Return each group's share of distinct companies. A company can be in several, so shares may sum to over 100."""
    key = key_of(by)
    counts = (
        with_keys(events, [by, "company"])
        .rollup(key)
        .agg(
            expr(f"{distinct_count(events, _COMPANY_KEY, [key])} AS num_of_companies"),
            expr(f"{distinct_count(events, _COMPANY_KEY)} AS in_all"),
            expr("grouping_id() = 1 AS is_total"),
        )
        .selectExpr("*", "max(if(is_total, in_all, NULL)) OVER () AS total_companies")
    )
    return (
        join_groups(
            summarize(events, [by], rows=ROWS), counts.filter("NOT is_total"), [key]
        )
        .withColumn(
            "percentange_of_companies",
            percent("num_of_companies", "total_companies", 0),
        )
        .selectExpr(by, "num_of_companies", "percentange_of_companies")
        .orderBy(desc("num_of_companies"))
    )


def company_share_by_country(events: DataFrame) -> DataFrame:
    """Return each country's distinct company count and share of all companies, largest first."""
    return _company_share(events, "country")


def company_share_by_industry(events: DataFrame) -> DataFrame:
    """Return each industry's distinct company count and share of all companies, largest first."""
    return _company_share(events, "industry")


def industry_funding_rank(events: DataFrame) -> DataFrame:
    """Rank industries by funds per company, rounded before ranking. A company's funds are counted once per event."""
    funds = summarize(events, ["industry"], total_funds=total("funds_raised_millions"))
    return (
        with_distinct_count(
            funds, events, ["industry"], of="company", name="num_of_companies"
        )
        .selectExpr("industry", "num_of_companies", "total_funds")
        .withColumn(
            "avg_funds",
            exact_ratio("total_funds", "num_of_companies", 0).cast("bigint"),
        )
        .selectExpr(
            "*", "bigint(dense_rank() OVER (ORDER BY avg_funds DESC)) AS avg_funds_rank"
        )
    )


def company_totals(events: DataFrame) -> DataFrame:
    """Pre-aggregate by exact company, country and industry, for ``company_reports`` and ``company_layoff_rank``."""
    if _EVENT_COUNT in events.columns:
        return events
    sums = [
        f"sum({name}) AS {name}"
        for name in ("total_laid_off", "funds_raised_millions")
        if name in events.columns
    ]
    return aggregate(
        events, ["company", "country", "industry"], f"count(*) AS {_EVENT_COUNT}", *sums
    )


def company_layoff_rank(events: DataFrame) -> DataFrame:
    """Rank companies by total layoffs, with each company's share of the grand total."""
    event_count = total(_EVENT_COUNT) if _EVENT_COUNT in events.columns else ROWS
    companies = summarize(
        events,
        ["company"],
        num_of_events=event_count,
        total_layoffs=total("total_laid_off"),
    )
    companies = materialize(
        companies.selectExpr("company", "num_of_events", "total_layoffs")
    )
    ranked = dense_rank_desc(
        companies.filter("company IS NOT NULL"), "total_layoffs", "layoff_rank"
    )
    return (
        with_scalar(ranked, companies.selectExpr("sum(total_layoffs) AS grand_total"))
        .withColumn("percentage", percent("total_layoffs", "grand_total", 4))
        .selectExpr(
            "company", "num_of_events", "total_layoffs", "percentage", "layoff_rank"
        )
    )


def industry_share_by_year(events: DataFrame) -> DataFrame:
    """Return the company count and layoffs per year and industry, with the layoff share and rank within the year."""
    non_null = events.filter("event_date IS NOT NULL AND total_laid_off IS NOT NULL")
    non_null = non_null.selectExpr("*", "year(event_date) AS the_year")
    layoffs = summarize(
        non_null, ["industry"], ["the_year"], total_layoffs=total("total_laid_off")
    )
    return (
        with_distinct_count(
            layoffs,
            non_null,
            ["industry"],
            ["the_year"],
            of="company",
            name="num_of_companies",
        )
        .selectExpr("the_year", "industry", "num_of_companies", "total_layoffs")
        .withColumn(
            "percentage", percent_of_total("total_layoffs", 2, within=["the_year"])
        )
        .selectExpr(
            "*",
            "bigint(dense_rank() OVER (PARTITION BY the_year ORDER BY total_layoffs DESC)) AS rank_in_year",
        )
    )


def approx_company_share(events: DataFrame) -> DataFrame:
    """Estimate distinct companies per country, per industry and overall in one pass that shuffles only HLL sketches."""
    dimensions = ["country", "industry", "all"]
    keyed = with_match_keys(events, ["company"]).selectExpr("*", "string(NULL) AS all")
    unpivoted = keyed.unpivot(["company"], dimensions, "dimension", "label")
    groups = summarize_sketches(
        unpivoted,
        ["label"],
        ["dimension"],
        row_count=ROWS,
        names=distinct_sketch("company"),
    )
    estimates = groups.selectExpr(
        "dimension",
        "label",
        "row_count",
        "hll_sketch_estimate(names) AS approx_companies",
    )
    overall_estimate = "max(if(dimension = 'all', approx_companies, NULL)) OVER ()"
    return (
        with_all_labels(estimates, dimension=dimensions)
        .filter("row_count > 0 OR dimension = 'all'")
        .fillna(0)
        .selectExpr(
            "*",
            f"try_divide(100 * approx_companies, {overall_estimate}) AS approx_percentage",
        )
    )


HEAD_COUNT_REPORTS: list[Report] = [
    layoffs_per_year,
    layoff_share_by_month,
    total_layoffs,
    layoff_share_by_industry,
]
COMPANY_REPORTS: list[Report] = [
    total_companies,
    company_share_by_country,
    company_share_by_industry,
    industry_funding_rank,
]
STANDARD_REPORTS = [report.__name__ for report in HEAD_COUNT_REPORTS + COMPANY_REPORTS]
LABEL_COLUMNS = {"the_year", "the_month_year", "industry", "country"}
"""The dimension columns of the standard reports; all other columns are metrics."""


def head_count_reports(events: DataFrame) -> dict[str, DataFrame]:
    """Build the four head count reports, keyed by name, from one materialized aggregate."""
    by_day = materialize(
        aggregate(
            events, ["event_date", "industry"], "sum(total_laid_off) AS total_laid_off"
        )
    )
    return {report.__name__: report(by_day) for report in HEAD_COUNT_REPORTS}


def company_reports(events: DataFrame) -> dict[str, DataFrame]:
    """Build the four company reports, keyed by name, from one materialized aggregate with precomputed match keys.

    Each company's first occurrence is flagged per country, per industry and overall, so distinct counts become sums.
    """
    keyed = with_keys(company_totals(events), ["company", "country", "industry"])
    flagged = flag_first_occurrences(
        keyed, _COMPANY_KEY, [key_of("country")], [key_of("industry")]
    )
    by_company = materialize(flagged.drop("company", "total_laid_off", _EVENT_COUNT))
    by_company = by_company.withColumn("company", col(_COMPANY_KEY))
    return {report.__name__: report(by_company) for report in COMPANY_REPORTS}


def standard_reports(events: DataFrame) -> dict[str, DataFrame]:
    """Build the eight standard reports, keyed by name.

    Pre-aggregating at a finer grain preserves sums and distinct counts, so the table is
    reduced to two materialized aggregates and the reports read those.
    """
    spark = events.sparkSession
    head_counts, companies = run_concurrently(
        spark, lambda: head_count_reports(events), lambda: company_reports(events)
    )
    return head_counts | companies


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot standard reports into one long-format table of ``report``, ``label``, ``measure`` and ``amount``."""
    return stack_reports(reports, LABEL_COLUMNS, ["label"], "bigint")


def compare_report_metrics(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each metric from two versions of the reports as ``amount_before`` and ``amount_after``; null if absent.

    Label matching is null-safe and ignores case and accents. The spelling in ``after`` takes precedence.
    """
    before_metrics = (
        unpivot_reports(before)
        .withColumnRenamed("amount", "amount_before")
        .withColumn("edition", lit(1))
    )
    after_metrics = (
        unpivot_reports(after)
        .withColumnRenamed("amount", "amount_after")
        .withColumn("edition", lit(2))
    )
    paired = aggregate(
        before_metrics.unionByName(after_metrics, allowMissingColumns=True),
        ["report", match_key("label").alias(key_of("label")), "measure"],
        "max_by(label, edition) AS label",
        "max(amount_before) AS amount_before",
        "max(amount_after) AS amount_after",
    )
    return paired.select("report", "label", "measure", "amount_before", "amount_after")


def compute_overstatement(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Extend ``compare_report_metrics`` with the percentage by which ``amount_before`` exceeds ``amount_after``."""
    overstatement = percent(
        "(cast(amount_before AS decimal(20, 0)) - amount_after)", "amount_after", 2
    )
    return compare_report_metrics(before, after).withColumn(
        "inflation_percentage", overstatement
    )
