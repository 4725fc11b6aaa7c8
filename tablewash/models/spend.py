"""Least-squares model of spend: an intercept plus fixed effects for age group, gender and category.

Raw averages mislead when groups buy different products; the effects control for product mix.

Transactions are aggregated to one cell per combination, and the category effects are partialled out by
centring within each category (the Frisch-Waugh-Lovell theorem). The age group and gender effects are then
solved iteratively over the materialized cells. Each factor can have any number of levels.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewash.operators.grouping import ROWS, aggregate, key_of, summarize, total
from tablewash.operators.joins import lookup_join
from tablewash.operators.reshaping import stack_expr
from tablewash.plans.retail_preparation import CATEGORY
from tablewash.sources.scratch import materialize

_CATEGORY_WINDOW = f"OVER (PARTITION BY {key_of(CATEGORY)})"
# Residual tolerance, relative to the amounts. Set well above floating-point rounding error.
_TOLERANCE = 1e-11


@dataclass(frozen=True)
class SpendFit:
    fitted: DataFrame
    """Transaction count, mean spend and fitted spend for each observed combination."""

    effects: DataFrame
    """The intercept (the overall mean) and each level's effect. A factor's effects have a weighted mean of zero."""


def _aggregate_cells(transactions: DataFrame) -> DataFrame:
    valid = transactions.filter(
        f"total_amount IS NOT NULL AND gender IS NOT NULL AND {CATEGORY} IS NOT NULL"
    )
    return summarize(
        valid, ["gender", CATEGORY], ["age_group"], n=ROWS, amount=total("total_amount")
    ).selectExpr(
        "* EXCEPT (amount)",
        "double(amount) AS amount",
        "'age ' || age_group AS age_level",
        f"'gender ' || {key_of('gender')} AS gender_level",
        f"sum(n) {_CATEGORY_WINDOW} AS category_n",
        f"double(sum(amount) {_CATEGORY_WINDOW}) / sum(n) {_CATEGORY_WINDOW} AS category_mean",
    )


def _with_matvec_product(levels: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``response``, the product of the normal-equations matrix and the ``direction`` vector."""
    cell_window = f"OVER (PARTITION BY {key_of(CATEGORY)}, age_level, gender_level)"
    centred = f"n * (sum(direction) {cell_window} - sum(n * direction) {_CATEGORY_WINDOW} / category_n) AS response"
    terms = lookup_join(
        entries, levels.select("level", "direction"), ["level"]
    ).selectExpr("level", centred)
    return materialize(
        levels.join(aggregate(terms, ["level"], "sum(response) AS response"), "level")
    )


def _solve_level_effects(cells: DataFrame) -> DataFrame:
    """Solve for the ``effect`` of each age and gender ``level``. The returned solution may not be unique.

    Uses the conjugate gradient method, preconditioned by each level's row count. Every iteration is materialized.
    """
    entries = cells.selectExpr("*", "explode(array(age_level, gender_level)) AS level")
    totals = aggregate(
        entries, ["level"], "sum(n) AS n", "sum(amount - n * category_mean) AS residual"
    )
    levels = materialize(totals).selectExpr(
        "*", "0D AS effect", "residual / n AS direction"
    )
    error_expr = "coalesce(sum(residual * residual / n), 0)"
    (error,) = levels.selectExpr(error_expr).first()
    (threshold,) = cells.selectExpr(
        f"coalesce(sum(amount * amount / n), 0) * {_TOLERANCE**2!r}D"
    ).first()
    while error > threshold:
        levels = _with_matvec_product(levels, entries)
        step = f"{error / levels.selectExpr('sum(direction * response)').first()[0]!r}D"
        levels = levels.withColumns(
            {
                "effect": expr(f"effect + {step} * direction"),
                "residual": expr(f"residual - {step} * response"),
            }
        )
        prev_error, (error,) = error, levels.selectExpr(error_expr).first()
        direction = expr(f"residual / n + {error / prev_error!r}D * direction")
        levels = levels.withColumn("direction", direction).drop("response")
    return levels.select("level", "effect")


def fit_spend(transactions: DataFrame) -> SpendFit:
    """Fit the model on transactions with a non-null total, gender and category, weighting them equally."""
    base_cells = materialize(_aggregate_cells(transactions))
    cells = base_cells
    effects = _solve_level_effects(base_cells)
    for factor in ("age", "gender"):
        cells = lookup_join(
            cells,
            effects.toDF(f"{factor}_level", f"{factor}_effect"),
            [f"{factor}_level"],
            like=base_cells,
        )
    cells = cells.selectExpr(
        "*",
        f"category_mean - sum(n * (age_effect + gender_effect)) {_CATEGORY_WINDOW} / category_n AS category_effect",
    )
    fitted = cells.selectExpr(
        "age_group",
        "gender",
        f"{CATEGORY} AS product_category",
        "n AS num_of_transactions",
        "amount / n AS avg_spending",
        "age_effect + gender_effect + category_effect AS fitted_spending",
    )
    return SpendFit(fitted, _centre_effects(cells))


def _centre_effects(cells: DataFrame) -> DataFrame:
    factors = {
        "age_group": ["age_group", "age_group", "age_effect"],
        "gender": [key_of("gender"), "gender", "gender_effect"],
        "product_category": [key_of(CATEGORY), CATEGORY, "category_effect"],
    }
    terms = cells.selectExpr(
        "n", stack_expr(factors, "factor", "key", "level", "effect")
    )
    levels = aggregate(
        terms,
        ["factor", "key"],
        "min(level) AS level",
        "sum(n) AS n",
        "min(effect) AS effect",
    )
    factor_mean = (
        "sum(n * effect) OVER (PARTITION BY factor) / sum(n) OVER (PARTITION BY factor)"
    )
    effects = levels.selectExpr(
        "factor",
        "level",
        "n AS num_of_transactions",
        f"effect - {factor_mean} AS effect",
    )
    return effects.union(
        cells.selectExpr("'constant'", "NULL", "sum(n)", "sum(amount) / sum(n)")
    )
