"""Run a corpus query on a source folder, and print its result or write it as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tablewash.llm import queries
from tablewash.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and "source" in inspect.signature(function).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablewash.llm", description=__doc__)
    parser.add_argument("query", choices=list(QUERIES))
    parser.add_argument("source", help="folder of the corpus tables")
    parser.add_argument("output", nargs="?", help="a new folder for the result")
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](build_session(), args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
