"""Data profiling and quality audits. Each scans the table once, regardless of the number of columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import NumericType, StringType

from tablewash.functions.dates import parse_date_iso, parse_date_us
from tablewash.functions.numbers import percent
from tablewash.functions.quoting import identifier, literal
from tablewash.operators.grouping import ROWS, Measure, aggregate, summarize, total
from tablewash.operators.reshaping import stack_expr, with_all_labels
from tablewash.operators.schema import require_columns

SPARSE_PERCENT = 70
RETYPE_PERCENT = 95
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_column: str
) -> DataFrame:
    require_columns(df, columns)
    return df.unpivot([], list(map(identifier, columns)), "column_name", value_column)


def missing_rows(
    df: DataFrame, columns: Sequence[str], zero_is_missing: bool = True
) -> DataFrame:
    """Return each row once per missing value in ``columns``, with the column name in ``missing_column``.

    Nulls and empty strings count as missing, as does numeric 0 unless ``zero_is_missing`` is false.
    """
    require_columns(df, columns)
    name_exprs = []
    for name in columns:
        column = identifier(name)
        data_type = df.schema[name].dataType
        is_missing_sql = f"{column} IS NULL"
        if isinstance(data_type, StringType):
            is_missing_sql += f" OR {column} = ''"
        elif isinstance(data_type, NumericType) and zero_is_missing:
            is_missing_sql += f" OR {column} = 0"
        name_exprs.append(f"if({is_missing_sql}, {literal(name)}, NULL)")
    exploded_df = df.selectExpr(
        f"explode(array({', '.join(name_exprs)})) AS missing_column", "*"
    )
    return exploded_df.filter("missing_column IS NOT NULL")


def missing_profile(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    sparse_percent: int = SPARSE_PERCENT,
) -> DataFrame:
    """Return each column's null count and percentage, overall or grouped by the string columns in ``by``.

    ``is_sparse`` is true when the unrounded percentage is above ``sparse_percent``.
    """
    require_columns(df, [*columns, *by])
    return profile_from_counts(
        summarize(df, by, **null_count_measures(columns)), columns, by, sparse_percent
    )


def null_count_measures(columns: Sequence[str]) -> dict[str, Measure]:
    """Return the measures used by ``missing_profile``, so callers can compute them in an existing pass."""
    measures = {
        f"_nulls_{i}": Measure(f"count_if({identifier(name)} IS NULL)")
        for i, name in enumerate(columns)
    }
    return {**measures, "total_rows": ROWS}


def profile_from_counts(
    counts_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    sparse_percent: int = SPARSE_PERCENT,
) -> DataFrame:
    """Build the ``missing_profile`` result from rows aggregated with ``null_count_measures``."""
    fields = {
        name: [count_column]
        for name, count_column in zip(columns, null_count_measures(columns))
    }
    stack_sql = stack_expr(fields, "column_name", "missing_rows")
    return (
        counts_df.selectExpr(*map(identifier, by), "total_rows", stack_sql)
        .withColumn("missing_percentage", percent("missing_rows", "total_rows", 4))
        .selectExpr(
            *map(identifier, by),
            "column_name",
            "total_rows",
            "missing_rows",
            "missing_percentage",
            f"missing_rows * 100 > total_rows * {sparse_percent} AS is_sparse",
        )
    )


def missingness_dependence(
    df: DataFrame, columns: Sequence[str], factors: Sequence[str]
) -> DataFrame:
    """Run Pearson's chi-square test of independence between each column's missingness and each string factor.

    With two outcomes, a level of ``n`` rows and ``m`` nulls adds ``(m - np)^2 / (np(1 - p))`` to the
    statistic, where ``p`` is the overall null rate; this also accounts for empty cells. The statistic
    and Cramér's V are null when there is nothing to test: one level, no nulls, or only nulls.
    """
    require_columns(df, [*columns, *factors])
    flags = {f"_null_{i}": name for i, name in enumerate(columns)}
    flag_exprs = [
        f"cast({identifier(name)} IS NULL AS int) AS {flag}"
        for flag, name in flags.items()
    ]
    long_df = df.selectExpr("*", *flag_exprs).unpivot(
        list(flags), list(map(identifier, factors)), "factor", "level"
    )
    levels_df = summarize(
        long_df, ["level"], ["factor"], n=ROWS, **{flag: total(flag) for flag in flags}
    )
    contingency_df = levels_df.selectExpr(
        "factor",
        "n",
        stack_expr({name: [flag] for flag, name in flags.items()}, "column_name", "m"),
    )
    window_sql = "OVER (PARTITION BY column_name, factor)"
    stats_df = aggregate(
        contingency_df.selectExpr(
            "*", f"sum(m) {window_sql} / sum(n) {window_sql} AS p"
        ),
        ["column_name", "factor"],
        "count(*) AS levels",
        "if(count(*) > 1, sum(try_divide(pow(m - n * p, 2), n * p * (1 - p))), NULL) AS chi_square",
        "sum(n) AS row_count",
    )
    stats_df = with_all_labels(stats_df, column_name=columns, factor=factors).fillna(
        {"levels": 0}
    )
    return stats_df.selectExpr(
        "* EXCEPT (row_count)", "sqrt(chi_square / row_count) AS cramers_v"
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's distinct values, ignoring case and accents, with row and spelling counts."""
    spelling_count = Measure("if(column_value IS NULL, 0, 1)")
    values_df = _unpivot_columns(df, columns, "column_value")
    summary_df = summarize(
        values_df,
        ["column_value"],
        ["column_name"],
        row_count=ROWS,
        spellings=spelling_count,
    )
    return summary_df.selectExpr(
        "column_name", "column_value", "row_count", "spellings"
    )


def trim_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's distinct non-null raw values with their trimmed form and row count."""
    values_df = _unpivot_columns(df, columns, "raw_value").filter(
        "raw_value IS NOT NULL"
    )
    return aggregate(
        values_df,
        ["column_name", "raw_value"],
        "trim(raw_value) AS trimmed_value",
        "trim(raw_value) <> raw_value AS changed",
        "count(*) AS row_count",
    )


def date_parse_audit(
    df: DataFrame,
    column: str,
    parser: Callable[[str, bool], Column],
    strict: bool = False,
) -> DataFrame:
    """Return each distinct raw value with its parsed date. If ``strict``, an unparseable value fails the query."""
    require_columns(df, [column])
    counts_df = aggregate(df, [column], "count(*) AS row_count")
    return counts_df.select(
        identifier(column), parser(column, strict).alias("parsed_date"), "row_count"
    )


def suggest_column_types(
    df: DataFrame, retype_percent: int = RETYPE_PERCENT
) -> DataFrame:
    """Count the non-empty, numeric and date values in each string column and suggest a type from those counts."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    values_df = _unpivot_columns(df, string_columns, "value")
    # Numbers and dates start with a minus sign or a digit, so this range check skips the regexes for most text.
    candidates_df = values_df.selectExpr(
        "*", "if(value BETWEEN '-' AND ':', value, NULL) AS candidate"
    )
    counts_df = aggregate(
        candidates_df.withColumns(
            {
                "us_date": parse_date_us("candidate"),
                "iso_date": parse_date_iso("candidate"),
            }
        ),
        ["column_name"],
        "count_if(value <> '') AS filled_values",
        f"count_if(candidate RLIKE {literal(_NUMBER_PATTERN)}) AS number_values",
        "count(us_date) + count(iso_date) AS date_values",
    )
    threshold_sql = f"greatest(1, filled_values * {retype_percent})"
    return (
        with_all_labels(counts_df, column_name=string_columns)
        .fillna(0)
        .selectExpr(
            "*",
            f"""CASE WHEN date_values * 100 >= {threshold_sql} THEN 'date'
                     WHEN number_values * 100 >= {threshold_sql} THEN 'number'
                     ELSE 'text' END AS suggested_type""",
        )
    )


def build_quality_scorecard(
    df: DataFrame, row_checks: Mapping[str, str], table_checks: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per check with the count and percentage of failing rows.

    A row check is a SQL predicate that is true for failing rows; all row checks run in a single pass. A
    table check is a single-row, single-column aggregate holding the number of failing rows.
    """
    failure_exprs = [
        f"count_if({condition}) AS _failed_{i}"
        for i, condition in enumerate(row_checks.values())
    ]
    fields = {name: [f"_failed_{i}", "total_rows"] for i, name in enumerate(row_checks)}
    checks_df = df.selectExpr("count(*) AS total_rows", *failure_exprs)
    checks_df = checks_df.selectExpr(
        stack_expr(fields, "check_name", "failed_rows", "counted")
    )
    for name, failure_count_df in table_checks.items():
        checks_df = checks_df.union(
            failure_count_df.selectExpr(literal(name), "*", "NULL")
        )
    scorecard_df = checks_df.selectExpr(
        "check_name", "failed_rows", "max(counted) OVER () AS total_rows"
    )
    return scorecard_df.withColumn(
        "failed_percentage", percent("failed_rows", "total_rows", 4)
    )
