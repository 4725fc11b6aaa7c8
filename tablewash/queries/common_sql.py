"""DuckDB SQL fragments shared by the reference queries.

These are implemented independently of the library's rules, so comparison tests also cover those rules.
String matching uses ICU directly, and ratios are rounded using integer arithmetic.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import zip_longest

LAYOFF_SELECT_LIST = (
    "src_id, company, location, industry, total_laid_off, percentage_laid_off, date_text, stage, country,"
    " funds_raised_millions"
)
EVENT_SELECT_LIST = (
    "company, location, industry, total_laid_off, percentage_laid_off, event_date, stage, country,"
    " funds_raised_millions"
)
AGE_GROUP = """CASE WHEN age >= 60 THEN 'Senior' WHEN age >= 45 THEN 'Middle Age' WHEN age >= 26 THEN 'Adult'
    WHEN age >= 18 THEN 'Young Adult' ELSE 'N/A' END"""
EXPECTED_TOTAL = "quantity * price_per_unit::DECIMAL(24, 2)"


def key(*texts: str) -> str:
    """Build SQL for each expression's primary-strength collation key: its sort key up to the first level separator."""
    return ", ".join(
        f"regexp_extract(icu_sort_key({text}, 'en'), '^((?:..)*?)01', 1)"
        for text in texts
    )


def plain(text: str) -> str:
    return f"strip_accents(lower(trim({text}, ' ')))"


def has_prefix(text: str, prefix: str) -> str:
    return f"starts_with(strip_accents(lower({text})), '{prefix.lower()}')"


def ratio(numerator: str, denominator: str, scale: int) -> str:
    dividend, divisor = (
        f"(({operand})::DECIMAL(30, 6) * 1000000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    magnitude = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    unscaled_value = f"sign({dividend}) * sign({divisor}) * ({magnitude})"
    return f"(({unscaled_value})::DECIMAL(30, 0) * {10**-scale:.{scale}f})"


def percent(numerator: str, denominator: str, scale: int) -> str:
    return f"{ratio(f'100 * ({numerator})', denominator, scale)}::{'DOUBLE' if scale else 'BIGINT'}"


def _parse_date_sql(text: str, pattern: str, date_format: str) -> str:
    timestamp = f"try_strptime({text}, '{date_format}')"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') AND year({timestamp}) > 0 THEN {timestamp}::DATE END)"


def us_date(text: str) -> str:
    return _parse_date_sql(text, r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y")


def iso_date(text: str) -> str:
    return _parse_date_sql(text, r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d")


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def unpivot_reports_sql(
    reports: Mapping[str, tuple[str, str]], labels: Sequence[str], amount_type: str
) -> str:
    """Build SQL that unpivots the reports into one row per measure value.

    ``reports`` maps each report name to its SQL and its space-separated dimension columns.
    """
    selects = []
    for name, (report_sql, keys) in reports.items():
        label_exprs = [
            f"{column}::VARCHAR AS {label}"
            for label, column in zip_longest(labels, keys.split(), fillvalue="NULL")
        ]
        measures = f"* EXCLUDE ({', '.join(keys.split())})" if keys else "*"
        selects.append(f"""
            FROM (SELECT '{name}' AS report, {", ".join(label_exprs)}, COLUMNS({measures})::{amount_type} FROM ({report_sql}))
            UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (report, {", ".join(labels)}))))
        """)
    return union_all(selects)


DUPLICATE_KEYS_SQL = (
    f"{key('company', 'location', 'industry', 'percentage_laid_off', 'stage', 'country')},"
    " total_laid_off, funds_raised_millions"
)
