"""Run a predefined query: ``python -m riskloom.queries <module>.<query> <data_dir>``."""

import argparse
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import build_session


def query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"riskloom.queries.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name!r}") from error


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "riskloom.queries", description="Run a ready-made query."
    )
    parser.add_argument(
        "query", type=query, help="such as business_dashboard.risk_feed"
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    args = parser.parse_args(argv)

    result = args.query(build_session("riskloom query"), args.data_dir)
    if args.output is None:
        result.show(args.rows, truncate=False)
    else:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
