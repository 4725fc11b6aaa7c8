"""Cleaning rules that transform raw layoff events into the clean table.

Rule order affects the result. Deduplication runs before trimming, so whitespace-padded duplicates remain, and
the prefix, blank and trailing-dot rules also run on untrimmed text. Rows with no measures are used for industry
imputation before they are dropped. ``layoff_audits`` reports the issues that this order leaves.

Every step passes extra columns through unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, trim

from tablewash.functions.dates import parse_date_us
from tablewash.functions.text import blank_to_null, canonicalize_prefix, strip_trailing
from tablewash.operators.duplicates import drop_duplicates
from tablewash.operators.imputation import impute_from_peers
from tablewash.operators.rewrites import drop_rows_all_null, override_by_key
from tablewash.operators.schema import rename_columns
from tablewash.sources.scratch import materialize_split
from tablewash.sources.tables import LAYOFF_FIELDS

ROW_ID = "src_id"
EVENT_COLUMNS = [ROW_ID, *LAYOFF_FIELDS]
TEXT_COLUMNS = ["company", "location", "industry", "stage", "country"]
MEASURES = ["total_laid_off", "percentage_laid_off"]

DATED_DUPLICATE_KEYS = list(LAYOFF_FIELDS)
DUPLICATE_KEYS = [name for name in LAYOFF_FIELDS if name != "date_text"]
"""Records that match on every field except the date are treated as duplicates."""

INDUSTRY_DONOR_KEYS = ["company", "location"]
DATE_DONOR_KEYS = [
    "company",
    "location",
    "industry",
    "total_laid_off",
    "stage",
    "country",
    "funds_raised_millions",
]

INDUSTRY_PREFIXES = {"Crypto": "Crypto Currency"}
"""Maps the common prefix of an industry's spelling variants to its canonical label."""


def profiled_columns(date_column: str) -> list[str]:
    """Return the columns whose null rate is monitored because cleaning cannot impute them."""
    return [*MEASURES, "stage", date_column, "funds_raised_millions"]


@dataclass(frozen=True)
class Corrections:
    """Manual correction tables: industry overrides by company, and whole-value location replacements."""

    industry_overrides: DataFrame
    location_fixes: DataFrame

    def override_industries(
        self, events: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        overrides = self.industry_overrides.selectExpr(
            "override_id", "company", "industry"
        )
        return override_by_key(events, "company", "industry", overrides, like)

    def repair_locations(
        self, events: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        fixes = self.location_fixes.selectExpr("fix_id", "old_value", "new_value")
        return override_by_key(events, "location", "location", fixes, like)

    def apply(self, events: DataFrame) -> DataFrame:
        return self.repair_locations(self.override_industries(events), like=events)


def deduplicate(raw: DataFrame, date_in_key: bool = False) -> DataFrame:
    """Keep the row with the lowest ``src_id`` in each group of duplicates, and drop ``loaded_at``."""
    keys = DATED_DUPLICATE_KEYS if date_in_key else DUPLICATE_KEYS
    return drop_duplicates(raw.drop("loaded_at"), keys, ROW_ID)


def standardize(events: DataFrame) -> DataFrame:
    """Standardize the text columns and parse ``date_text`` into ``event_date``, using only row-level rules."""
    rules = {
        "company": expr("trim(company)"),
        "location": expr("trim(location)"),
        "industry": trim(
            blank_to_null(canonicalize_prefix("industry", INDUSTRY_PREFIXES))
        ),
        "stage": expr("trim(stage)"),
        "country": trim(strip_trailing("country", ".")),
        "date_text": parse_date_us("date_text"),
    }
    return rename_columns(events.withColumns(rules), {"date_text": "event_date"})


def fill_industries(standardized: DataFrame, corrections: Corrections) -> DataFrame:
    """Impute null industries by company and location, then apply the overrides. The input should be materialized."""
    imputed = impute_from_peers(standardized, INDUSTRY_DONOR_KEYS, "industry")
    return corrections.override_industries(imputed, like=standardized)


def finish(
    imputed: DataFrame, corrections: Corrections, like: DataFrame | None = None
) -> DataFrame:
    """Drop rows where both measures are null, and apply the location fixes."""
    return corrections.repair_locations(drop_rows_all_null(imputed, MEASURES), like)


def materialize_standardized(standardized: DataFrame) -> DataFrame:
    """Materialize the rows, split so that those with a null industry and their donors can be read separately."""
    return materialize_split(standardized, isnull("industry"))


def complete(standardized: DataFrame, corrections: Corrections) -> DataFrame:
    """Apply all the rules that follow ``materialize_standardized``."""
    return finish(
        fill_industries(standardized, corrections), corrections, like=standardized
    )


def clean(
    raw: DataFrame, corrections: Corrections, date_in_key: bool = False
) -> DataFrame:
    """Apply all the rules in order. Eagerly materializes the deduplicated rows in scratch space."""
    return complete(
        materialize_standardized(standardize(deduplicate(raw, date_in_key))),
        corrections,
    )


def find_unparseable_dates(raw: DataFrame) -> DataFrame:
    """Return rows whose non-null ``date_text`` cannot be parsed and would be lost on conversion to a date."""
    return raw.filter("date_text IS NOT NULL").filter(
        isnull(parse_date_us("date_text"))
    )
