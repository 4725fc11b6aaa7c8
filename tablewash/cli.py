"""Command-line interface for running jobs, streams, queries and SQL, and for inspecting target tables."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from tablewash import queries, views
from tablewash.jobs import (
    history,
    ingest,
    layoffs,
    modelling,
    publishing,
    refresh,
    repairs,
    retail,
    staging,
)
from tablewash.session import build_session
from tablewash.sources.store import Store
from tablewash.sources.tables import read_validated
from tablewash.streaming import layoffs as layoff_streams
from tablewash.streaming import retail as retail_streams
from tablewash.streaming.deliveries import retail_deliveries_stream
from tablewash.streaming.following import run_table_stream

_DATE_IN_KEY_OPTION = {
    "date_in_key": {
        "action": "store_true",
        "help": "keep like events that have different dates",
    }
}
_STRICT_DATES_OPTION = {
    "strict_dates": {
        "action": "store_true",
        "help": "fail on an unreadable date, publishing nothing",
    }
}
_TABLE_OPTION = {"table": {"required": True, "help": "name of the source table"}}

# Command name -> (job function, options in addition to source and target).
JOBS: dict[str, tuple[Callable[..., Store], dict[str, dict]]] = {
    "ingest-layoffs": (ingest.ingest_layoffs, {}),
    "ingest-retail": (ingest.ingest_retail, {}),
    "back-up": (staging.back_up_table, _TABLE_OPTION),
    "stage": (staging.stage_like_source, _TABLE_OPTION),
    "number-duplicates": (staging.stage_numbered, {}),
    "clean-layoffs": (
        layoffs.clean_layoffs,
        _DATE_IN_KEY_OPTION | _STRICT_DATES_OPTION,
    ),
    "clean-in-stages": (
        layoffs.clean_in_stages,
        {"stop_after": {"choices": list(layoffs.STAGE_TABLES)}},
    ),
    "clean-and-report": (
        layoffs.clean_and_report,
        _DATE_IN_KEY_OPTION | _STRICT_DATES_OPTION,
    ),
    "report-layoffs": (layoffs.report_layoffs, {}),
    "log-changes": (layoffs.log_changes, {}),
    "merge-import": (history.merge_import, {}),
    "apply-corrections": (history.apply_corrections, {}),
    "refresh-layoffs": (refresh.refresh_layoffs, {}),
    "type-percentages": (repairs.type_percentages, {}),
    "repair-countries": (repairs.repair_countries, {}),
    "report-by-identity": (repairs.report_by_identity, {}),
    "publish-tables": (
        publishing.publish_tables,
        _DATE_IN_KEY_OPTION | _STRICT_DATES_OPTION,
    ),
    "prepare-retail": (retail.prepare_retail, _STRICT_DATES_OPTION),
    "report-retail": (retail.report_retail, _STRICT_DATES_OPTION),
    "restrict-age-groups": (
        retail.restrict_age_groups,
        {"strict": {"action": "store_true"}},
    ),
    "upsert-transactions": (
        retail.upsert_transactions,
        {"load_id": {"required": True, "help": "name of this load"}},
    ),
    "suggest-industries": (modelling.suggest_industries, {}),
    "model-missing-headcounts": (modelling.model_missing_headcounts, {}),
    "model-spend": (modelling.model_spend, {}),
}

# Stream name -> (stream function, source table).
STREAMS: dict[str, tuple[Callable[..., Store], str]] = {
    "standardize-layoffs": (layoff_streams.standardize_stream, "layoffs_raw"),
    "deduplicate-layoffs": (layoff_streams.deduplicate_stream, "layoffs_raw"),
    "backfill-industry": (layoff_streams.backfill_industry_stream, "layoffs_raw"),
    "monthly-share": (layoff_streams.monthly_share_stream, "layoffs_raw"),
    "check-totals": (retail_streams.check_totals_stream, "retail_raw"),
    "repeat-buyers": (retail_streams.repeat_buyers_stream, "retail_raw"),
    "retail-deliveries": (retail_deliveries_stream, "retail_lines"),
}

# Options accepted by only some queries.
QUERY_OPTIONS = {
    "prefix": {"help": "the start of the company names, for filter_prefix"},
    "names": {
        "nargs": "+",
        "help": "the companies, for filter_in and lookup_companies",
    },
    "prefixes": {
        "nargs": "+",
        "help": "the starts of company names, for lookup_companies",
    },
    "columns": {
        "nargs": "+",
        "help": "the columns to check, for missing_rows, missing_profile and trim_audit",
    },
    "strict": {
        "action": "store_const",
        "const": True,
        "help": "fail on an unreadable date, for date_parse_audit",
    },
}


def _print_store_summary(store: Store) -> None:
    print(
        json.dumps(
            {
                "tables": {name: store.paths(name) for name in store.names},
                "notes": store.notes,
            },
            indent=2,
        )
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job, options = JOBS[args.command]
    _print_store_summary(
        job(
            spark,
            args.source,
            args.target,
            **{name: getattr(args, name) for name in options},
        )
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job, table = STREAMS[args.name]
    if job is layoff_streams.standardize_stream:
        job = partial(job, corrections=layoffs.read_corrections(spark, args.source))
    elif job is retail_deliveries_stream:
        job = partial(job, stored=read_validated(spark, args.source, "retail_raw"))
    _print_store_summary(
        run_table_stream(
            spark,
            args.source,
            table,
            args.target,
            job,
            args.files_per_batch,
            args.interval,
        )
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = queries.discover_queries()[args.name]
    query_kwargs = {
        name: value
        for name in QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{args.name} does not take {', '.join(f'--{name}' for name in sorted(unsupported))}"
        )
    result_df = query(spark, args.source, **query_kwargs)
    if args.target is None:
        result_df.show(args.rows, truncate=40)
        return
    store = Store(spark, args.target)
    with store.update() as update:
        update.replace(args.name, result_df)
    _print_store_summary(store)


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.target)
    if args.table is None:
        _print_store_summary(store)
    else:
        views.read_table_or_view(store, args.table).show(args.rows, truncate=40)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    views.register_views(spark, args.folder, exact_text=args.exact_text)
    spark.sql(args.statement).show(args.rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewash", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    for name, (job, options) in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument("source", help="folder of the input")
        job_parser.add_argument("target", help="folder to publish to")
        for option, settings in options.items():
            job_parser.add_argument(f"--{option.replace('_', '-')}", **settings)
        job_parser.set_defaults(run=_run_job)

    stream_parser = subparsers.add_parser(
        "stream", help="Keep a table current as rows arrive in a source table."
    )
    stream_parser.add_argument("name", choices=list(STREAMS))
    stream_parser.add_argument("source")
    stream_parser.add_argument("target")
    stream_parser.add_argument(
        "--interval", help='run without end, with a batch this often, like "1 minute"'
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    stream_parser.set_defaults(run=_run_stream)

    query_parser = subparsers.add_parser(
        "query", help="Print the result of a ready-made query, or publish it."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(queries.discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    query_parser.add_argument("source")
    query_parser.add_argument("target", nargs="?")
    query_parser.add_argument("--rows", type=int, default=20)
    for option, settings in QUERY_OPTIONS.items():
        query_parser.add_argument(f"--{option}", **settings)
    query_parser.set_defaults(run=_run_query)

    sql_parser = subparsers.add_parser(
        "sql",
        help="Print the result of Spark SQL over the tables of a source or target.",
    )
    sql_parser.add_argument("folder")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--exact-text",
        action="store_true",
        help="let case and accents count; LIKE needs this",
    )
    sql_parser.add_argument("--rows", type=int, default=20)
    sql_parser.set_defaults(run=_run_sql)

    show_parser = subparsers.add_parser(
        "show", help="List the tables of a target, or print the first rows of one."
    )
    show_parser.add_argument("target")
    show_parser.add_argument(
        "table",
        nargs="?",
        help=f"a table of the target, or one of {', '.join(views.CURRENT_ROW_VIEWS)}",
    )
    show_parser.add_argument("--rows", type=int, default=20)
    show_parser.set_defaults(run=_show)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(build_session(), args)
