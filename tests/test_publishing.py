import pytest

from tablewash import cli
from tablewash.jobs.layoffs import CLEAN_TABLE, DATE_CHECK_TABLE
from tablewash.jobs.publishing import publish_tables
from tablewash.operators.schema import UnparseableTextError
from tablewash.sources.store import Store
from tablewash.views import register_views
from tests.rows import add_file, make_layoff, make_sale, write_source


def test_published_views_are_case_and_accent_insensitive_in_new_session(
    spark, tmp_path, target, capsys
):
    rows = [
        make_layoff(1, company="Café"),
        make_layoff(2, company="CAFE", stage="B"),
        make_layoff(3, company="Ca fe"),
    ]
    source = write_source(
        tmp_path / "source", layoffs_raw=rows, retail_raw=[make_sale(1)]
    )
    for _ in range(2):
        publish_tables(spark, source, target)

    session = spark.newSession()
    register_views(session, target)
    result_df = session.sql(
        "SELECT company FROM layoffs_clean WHERE company = 'cafe' ORDER BY src_id"
    )
    assert result_df.collect() == [("Café",), ("CAFE",)]
    assert (
        session.sql(
            "SELECT * FROM layoffs_clean WHERE startswith(company, 'cáf')"
        ).count()
        == 2
    )
    assert (
        session.sql("SELECT * FROM retail_prepared WHERE gender IN ('FEMALE')").count()
        == 1
    )

    cli.main(
        [
            "sql",
            target,
            "SELECT company FROM layoffs_clean WHERE company LIKE 'CA%'",
            "--exact-text",
        ]
    )
    stdout = capsys.readouterr().out
    assert "CAFE" in stdout and "Café" not in stdout


def test_strict_dates_ignores_dropped_duplicates_and_preserves_tables_on_failure(
    spark, tmp_path, target
):
    rows = [
        make_layoff(1),
        make_layoff(2, date_text="soon"),
        make_layoff(3, company="Bolt", date_text=None),
    ]
    source = write_source(
        tmp_path / "source", layoffs_raw=rows, retail_raw=[make_sale(1)]
    )
    store = publish_tables(spark, source, target, strict_dates=True)
    assert store.notes[DATE_CHECK_TABLE] == {
        "rows_checked": 2,
        "unreadable_rows": 0,
        "example_text": None,
    }

    add_file(
        source,
        "layoffs_raw",
        [make_layoff(4, date_text="", total_laid_off=None, percentage_laid_off=None)],
    )
    with pytest.raises(UnparseableTextError, match="such as ''") as exc_info:
        publish_tables(spark, source, target, strict_dates=True)
    assert exc_info.value.found == (3, 1, "")
    assert Store(spark, target).paths(CLEAN_TABLE) == store.paths(CLEAN_TABLE)
