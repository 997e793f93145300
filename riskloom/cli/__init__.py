"""Command-line interface: ``python -m riskloom <command> --lake <folder> ...``.

Commands exit with status 1 on missing or stale input or failed data quality checks, so a scheduler
can detect the failure.
"""

import argparse
import sys
from collections.abc import Sequence

from riskloom.cli import ingest, model, monitor, refine
from riskloom.cli.arguments import Commands
from riskloom.models.forest import NoTrainingData
from riskloom.models.registry import NoServingModel
from riskloom.operators.risk_rules import RiskRules
from riskloom.plans.lakehouse import Lakehouse
from riskloom.plans.refresh import StaleBronzeError, ChecksFailedError
from riskloom.session import build_session

_EXPECTED_ERRORS = (
    StaleBronzeError,
    ChecksFailedError,
    NoTrainingData,
    NoServingModel,
    FileNotFoundError,
)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        "riskloom", description="Payment-risk jobs on Apache Spark."
    )
    commands = Commands(parser)
    for module in (ingest, refine, model, monitor):
        module.add_commands(commands)
    args = parser.parse_args(argv)

    spark = build_session(f"riskloom {args.command}")
    lake = Lakehouse(
        spark, args.lake, args.file_format, args.bronze, RiskRules(args.intl_share)
    )
    try:
        args.run(lake, args)
    except _EXPECTED_ERRORS as error:
        print(f"{args.command}: {error}", file=sys.stderr)
        return 1
    return 0
