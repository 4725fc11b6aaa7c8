"""Transformations that prepare raw retail transactions for analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull

from tablewash.functions.dates import parse_date_iso
from tablewash.functions.labels import bucketize, validate_enum, enum_ordinal
from tablewash.operators.grouping import aggregate
from tablewash.operators.schema import drop_columns, rename_columns
from tablewash.sources.tables import RETAIL_FIELDS

AGE_GROUPS = {
    "Young Adult": (18, 25),
    "Adult": (26, 44),
    "Middle Age": (45, 59),
    "Senior": (60, None),
}
"""Age group labels in ascending order, mapped to their inclusive bounds."""

NO_AGE_GROUP = "N/A"
AGE_LABELS = [*AGE_GROUPS, NO_AGE_GROUP]

CATEGORY = "product_catagory"
"""Category column of the prepared table. The misspelling is kept for downstream consumers."""


def age_group() -> Column:
    """Bucket ``age`` into an age group, using ``N/A`` for minors and null ages."""
    return bucketize("age", AGE_GROUPS, NO_AGE_GROUP)


def prepare(raw: DataFrame) -> DataFrame:
    """Parse the sale date and add the age group, without dropping rows or changing other values."""
    parsed_df = raw.withColumns(
        {"sale_date": parse_date_iso("date_text"), "age_group": age_group()}
    )
    return rename_columns(
        drop_columns(parsed_df, "date_text", "loaded_at"),
        {"product_category": CATEGORY},
    )


def find_unparseable_dates(raw: DataFrame) -> DataFrame:
    """Return rows whose non-null ``date_text`` cannot be parsed as an ISO date."""
    return raw.filter("date_text IS NOT NULL").filter(
        isnull(parse_date_iso("date_text"))
    )


def declared_age_groups(transactions: DataFrame, strict: bool = False) -> DataFrame:
    """Return each transaction's age group and its ordinal.

    For ages outside ``AGE_GROUPS``, both are null, or the query fails if ``strict`` is set.
    """
    return (
        transactions.select("transaction_id", "age", age_group().alias("age_group"))
        .withColumn("age_group", validate_enum("age_group", list(AGE_GROUPS), strict))
        .withColumn("member_no", enum_ordinal("age_group", list(AGE_GROUPS)))
    )


def latest_versions(raw: DataFrame, by: str = "loaded_at") -> DataFrame:
    """Return the latest record for each transaction, ordered by the ``by`` column with nulls as the oldest.

    Ties go to the greatest record, compared column by column. This is a total ordering, so the result
    does not depend on how rows are split into batches.
    """
    latest_expr = f"max(struct({by}, {', '.join(RETAIL_FIELDS)})) AS version"
    latest_df = aggregate(
        raw.filter("transaction_id IS NOT NULL"), ["transaction_id"], latest_expr
    )
    return latest_df.selectExpr(*[f"version.{name}" for name in [*RETAIL_FIELDS, by]])
