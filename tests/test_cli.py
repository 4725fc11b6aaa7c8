import inspect
import json

import pytest

from tablewash import cli
from tablewash.jobs import retail
from tablewash.jobs.ingest import LAYOFFS_CSV
from tablewash.sources.store import Store
from tablewash.views import register_views
from tests.faults import stop_at_publication
from tests.rows import add_file, collect_multiset, make_layoff, make_sale, write_source


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    return run_cli


@pytest.mark.parametrize("name", cli.JOBS)
def test_job_signature_matches_declared_options(name):
    job, options = cli.JOBS[name]
    assert list(inspect.signature(job).parameters) == [
        "spark",
        "source",
        "target",
        *options,
    ]


def test_job_prints_commit_summary(run, tmp_path, target):
    source = write_source(
        tmp_path / "source", retail_raw=[make_sale(1), make_sale(1, customer_id="C2")]
    )
    summary = json.loads(
        run("upsert-transactions", source, target, "--load-id", "monday")
    )
    assert summary["notes"] == {"loads": ["monday"]} and summary == json.loads(
        run("show", target)
    )
    table_output = run("show", target, "current_transactions")
    assert "C2" in table_output and "C1" not in table_output


def test_jobs_run_from_csv_to_reports_in_one_directory(spark, run, tmp_path):
    project_dir = write_source(
        tmp_path / "project", layoffs_history=[make_layoff(0, company="Old")]
    )
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    event = "Acme,Oslo,Travel,7,0.1,3/6/2023,Seed,Norway.,50"
    (landing_dir / "monday.csv").write_text(
        "\n".join([",".join(LAYOFFS_CSV.header), event, event])
    )

    run("ingest-layoffs", str(landing_dir), project_dir)
    run("merge-import", project_dir, project_dir)
    run("report-layoffs", project_dir, project_dir)
    assert Store(spark, project_dir).read("total_layoffs").collect() == [(107,)]
    assert "|       2023-03|            2|" in run(
        "query", "stream_layoff_share_by_month", project_dir
    )


def test_stream_processes_new_files_on_each_run(run, tmp_path, target):
    for transaction_id in (1, 2):
        add_file(tmp_path, "retail_raw", [make_sale(transaction_id)])
        run("stream", "check-totals", str(tmp_path), target)
    assert "|2023-01-06|        2|" in run("show", target, "daily_tally")


def test_query_result_is_printed_or_written_to_target(run, small_source, target):
    output = run("query", "total_layoffs", small_source)
    run("query", "total_layoffs", small_source, target)
    assert run("show", target, "total_layoffs") == output


def test_stream_reads_only_committed_loads(run, tmp_path, target):
    landing_dir = tmp_path / "inbox"
    project_dir = str(tmp_path / "project")
    landing_dir.mkdir()
    for day in ("monday", "tuesday"):
        event = "Acme,Oslo,Travel,7,0.1,3/6/2023,Seed,Norway,50"
        (landing_dir / f"{day}.csv").write_text(
            f"{','.join(LAYOFFS_CSV.header)}\n{event}"
        )
        with stop_at_publication(1):
            run("ingest-layoffs", str(landing_dir), project_dir)
        run("ingest-layoffs", str(landing_dir), project_dir)
        run("stream", "deduplicate-layoffs", project_dir, target)
    assert "|Acme|  2|" in run(
        "sql", target, "SELECT company AS c, copies AS n FROM unique_events"
    )


def test_queries_accept_prefix_columns_and_names_options(spark, run, tmp_path, target):
    rows = [
        make_layoff(1, company="Café, Inc", stage=None),
        make_layoff(2, company="Bolt", country=""),
    ]
    source = write_source(
        tmp_path / "source", layoffs_raw=[*rows, make_layoff(3, company="Bol")]
    )

    def query_src_ids(name: str, *options: str) -> list[int]:
        run("query", name, source, target, *options)
        return sorted(row.src_id for row in Store(spark, target).read(name).collect())

    assert query_src_ids("filter_prefix", "--prefix", "BOL") == [2, 3]
    assert query_src_ids("filter_in", "--names", "cafe, inc", "BÓL", "O'Neil") == [1, 3]
    assert query_src_ids("missing_rows", "--columns", "stage") == [1]
    with pytest.raises(SystemExit, match="total_layoffs does not take --prefix"):
        query_src_ids("total_layoffs", "--prefix", "A")


def test_registers_input_and_committed_tables_as_views(spark, tmp_path):
    session = spark.newSession()
    project_dir = str(tmp_path)
    add_file(project_dir, "retail_raw", [make_sale(1), make_sale(1, customer_id="C2")])
    retail.upsert_transactions(session, project_dir, project_dir, "monday")
    tables = [
        "current_transactions",
        "retail_raw",
        "transaction_versions",
        "without_id",
    ]
    assert register_views(session, project_dir, "shop_") == [
        f"shop_{name}" for name in tables
    ]
    assert session.sql(
        "SELECT customer_id FROM shop_current_transactions"
    ).collect() == [("C2",)]


def test_company_lookup_reports_matches_per_search_term(spark, run, tmp_path, target):
    companies = ["Café, Inc", "CAFE, INC", " Café", "100% Oat", "1000 Oats", None]
    source = write_source(
        tmp_path / "source",
        layoffs_raw=[make_layoff(n, company=c) for n, c in enumerate(companies)],
    )

    def run_lookup(*options: str) -> dict[tuple, int]:
        run("query", "lookup_companies", source, target, *options)
        return collect_multiset(
            Store(spark, target)
            .read("lookup_companies")
            .select("kind", "entry", "src_id")
        )

    name_matches = [
        ("name", "Cafe, inc", 0),
        ("name", "Cafe, inc", 1),
        ("name", "O'Neil", None),
    ]
    assert run_lookup("--names", "cafe, inc", "O'Neil", "Cafe, inc") == dict.fromkeys(
        name_matches, 1
    )
    prefix_matches = [
        ("c", 0),
        ("c", 1),
        ("cáfe", 0),
        ("cáfe", 1),
        ("100%", 3),
        ("_", None),
        ("cafe, inc.", None),
    ]
    prefixes = [prefix for prefix, _ in prefix_matches]
    assert run_lookup("--prefixes", *prefixes) == {
        ("prefix", *pair): 1 for pair in prefix_matches
    }
