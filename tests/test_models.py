import random
from decimal import Decimal
from statistics import mean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from tablewash.functions.matching import match_key
from tablewash.jobs import modelling
from tablewash.models import headcount, industry
from tablewash.models.holdout import held_out
from tablewash.queries import estimates
from tablewash.queries.common_sql import AGE_GROUP, key
from tablewash.sources.tables import read_table
from tests.comparison import connect_duckdb
from tests.rows import collect_multiset, make_layoff, make_sale, write_source


def test_industry_predictions_beat_majority_class_baseline(
    spark, medium_source, target
):
    store = modelling.suggest_industries(spark, medium_source, target)
    companies = store.read("industry_predictions").toPandas()
    labelled = companies.dropna(subset="known_industry")
    train = labelled[~labelled.held_out]
    holdout = labelled[labelled.held_out]
    accuracy = (holdout.predicted_industry == holdout.known_industry).mean()
    baseline = (holdout.known_industry == train.known_industry.mode()[0]).mean()

    assert 0.1 <= len(holdout) / len(labelled) <= 0.3 and accuracy >= baseline + 0.25
    assert (
        companies.predicted_industry.isin(train.known_industry).all()
        and companies.confidence.between(0, 1).all()
    )
    assert holdout.confidence.mean() == pytest.approx(accuracy, abs=0.15)
    assert store.read("industry_accuracy").first()[:] == pytest.approx(
        (len(holdout), accuracy, baseline)
    )
    assert (
        store.read("industry_suggestions").count() == len(companies) - len(labelled) > 0
    )


def test_holdout_industry_labels_do_not_leak_into_training(spark, small_source):
    events_df = read_table(spark, small_source, "layoffs_history").withColumn(
        "name_key", match_key("company")
    )
    relabelled_df = events_df.withColumn(
        "industry", expr(f"if({held_out('name_key')}, 'Leak', industry)")
    )
    baseline, perturbed = (
        industry.predict_industries(df).selectExpr(
            "company", "predicted_industry", "round(confidence, 9)"
        )
        for df in (events_df, relabelled_df)
    )
    assert collect_multiset(baseline) == collect_multiset(perturbed)


def test_known_industries_match_reference_on_edge_case_rows(spark, odd_source):
    connection = connect_duckdb(odd_source)
    expected = connection.sql(f"""
        SELECT min(company), first(industry ORDER BY uses DESC, industry) FILTER (industry <> '')
        FROM (SELECT *, count(*) OVER (PARTITION BY {key("company")}, industry) AS uses FROM layoffs_history)
        WHERE company IS NOT NULL GROUP BY {key("company")}
    """).fetchall()
    companies = estimates.predict_missing_industry(spark, odd_source).collect()
    assert sorted(row[:2] for row in companies) == sorted(expected)


def test_industry_prediction_is_null_without_labels(spark, tmp_path):
    source = write_source(
        tmp_path,
        layoffs_history=[make_layoff(0, industry=""), make_layoff(0, company=None)],
    )
    assert estimates.predict_missing_industry(spark, source).collect() == [
        ("Acme", None, False, None, None)
    ]


def test_missing_headcount_model_beats_random_baseline(spark, medium_source, target):
    store = modelling.model_missing_headcounts(spark, medium_source, target)
    predictions = store.read("headcount_predictions").toPandas()
    holdout = predictions[predictions.held_out]
    n_pos = holdout.is_missing.sum()
    n_neg = (~holdout.is_missing).sum()
    auc = (
        holdout.probability.rank()[holdout.is_missing].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)

    assert (
        predictions.src_id.is_unique
        and len(predictions) == read_table(spark, medium_source, "layoffs_raw").count()
    )
    assert 0.1 <= predictions.held_out.mean() <= 0.3 and auc >= 0.6
    assert holdout.probability.mean() == pytest.approx(
        holdout.is_missing.mean(), abs=0.04
    )
    assert store.read("headcount_accuracy").first().area_under_curve == pytest.approx(
        auc, abs=1e-12
    )
    assert store.notes["headcount_fit"]["converged"]


def test_headcount_model_has_no_label_leakage(spark, odd_source):
    raw_df = read_table(spark, odd_source, "layoffs_raw")
    flip_labels_expr = (
        f"if({held_out('src_id')}, if(total_laid_off IS NULL, 1, NULL), total_laid_off)"
    )
    baseline, perturbed = (
        dict(
            headcount.fit_missing_headcount(df)
            .predictions.select("src_id", "probability")
            .collect()
        )
        for df in (raw_df, raw_df.withColumn("total_laid_off", expr(flip_labels_expr)))
    )
    assert baseline == pytest.approx(perturbed) and all(
        0 <= probability <= 1 for probability in baseline.values()
    )
    feature_groups_df = raw_df.groupBy(
        "stage", "industry", "country", "funds_raised_millions"
    ).agg(collect_list("src_id").alias("ids"))
    assert all(
        len({baseline[src_id] for src_id in group.ids}) == 1
        for group in feature_groups_df.collect()
    )


def test_headcount_model_runs_in_session_with_observed_metrics(spark, odd_source):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert estimates.missing_headcount_model(spark, odd_source).count() > 0


@pytest.mark.parametrize("rows", [0, 20])
def test_headcount_model_handles_input_without_missing_values(spark, tmp_path, rows):
    source = write_source(
        tmp_path, layoffs_raw=[make_layoff(src_id) for src_id in range(rows)]
    )
    predictions = estimates.missing_headcount_model(spark, source).collect()
    assert [row.probability < 0.1 for row in predictions] == [True] * rows


@pytest.fixture
def free_text_genders(tmp_path) -> str:
    rng = random.Random(0)
    rows = [
        make_sale(
            n,
            gender=f"g{n % 1100}",
            age=rng.randrange(10, 80),
            product_category=rng.choice("abcdefgh"),
            total_amount=Decimal(rng.randrange(1, 500)),
        )
        for n in range(3300)
    ]
    return write_source(tmp_path / "source", retail_raw=rows)


@pytest.mark.parametrize(
    "source_name", ["small_source", "odd_source", "free_text_genders"]
)
def test_spend_fit_matches_row_level_least_squares(spark, request, target, source_name):
    source = request.getfixturevalue(source_name)
    connection = connect_duckdb(source)
    sales = connection.sql(f"""
        SELECT {AGE_GROUP} AS age_group, {key("gender")} AS gender_key, {key("product_category")} AS category_key,
               gender, product_category, total_amount::DOUBLE AS amount
        FROM retail_raw WHERE total_amount IS NOT NULL AND gender IS NOT NULL AND product_category IS NOT NULL
    """).to_arrow_table().to_pandas()
    factors = ["age_group", "gender_key", "category_key"]
    design_matrix = pd.get_dummies(sales[factors]).to_numpy(float)
    sales["fitted"] = design_matrix @ np.linalg.lstsq(design_matrix, sales.amount)[0]
    expected = {
        (age_group, group.gender.min(), group.product_category.min()): pytest.approx(
            (len(group), group.amount.mean(), group.fitted.mean())
        )
        for (age_group, _, _), group in sales.groupby(factors)
    }

    store = modelling.model_spend(spark, source, target)
    assert {
        row[:3]: row[3:] for row in store.read("spend_fitted").collect()
    } == expected
    assert store.read("spend_effects").where(
        "factor = 'constant'"
    ).first().effect == pytest.approx(sales.amount.mean())


def test_spend_effects_control_for_product_mix(spark, tmp_path, target):
    # Men pay 2 less within each category, but buy from the expensive category more often.
    groups = [
        ("Female", "Toys", 12, 3),
        ("Male", "Toys", 10, 1),
        ("Female", "Bikes", 102, 1),
        ("Male", "Bikes", 100, 3),
    ]
    rows = [
        make_sale(0, gender=g, product_category=c, total_amount=Decimal(amount))
        for g, c, amount, n in groups
        for _ in range(n)
    ]
    store = modelling.model_spend(
        spark, write_source(tmp_path / "source", retail_raw=rows), target
    )
    effects = {row.level: row.effect for row in store.read("spend_effects").collect()}
    intercept = float(mean(row["total_amount"] for row in rows))
    assert effects == pytest.approx(
        {
            None: intercept,
            "Adult": 0,
            "Female": 1,
            "Male": -1,
            "Toys": -45,
            "Bikes": 45,
        },
        abs=1e-9,
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_spend_fit_handles_collinear_factors(spark, tmp_path, count):
    rows = [
        make_sale(
            n, gender=f"g{n}", product_category=f"c{n}", total_amount=Decimal(7 * n)
        )
        for n in range(count)
    ]
    fitted = estimates.spend_effects_model(
        spark, write_source(tmp_path, retail_raw=rows)
    ).collect()
    assert sorted(row.fitted_spending for row in fitted) == pytest.approx(
        [7 * n for n in range(count)], abs=1e-9
    )


def test_extreme_evidence_weight_outweighs_larger_prior(spark):
    evidence_sql = "VALUES (1, 'a', 0.9D, 800D), (1, 'b', 0.1D, 900D) AS t(company_hash, industry, prior, weight)"
    assert industry.select_top_industries(spark.sql(evidence_sql)).collect() == [
        (1, "b", 1.0)
    ]
