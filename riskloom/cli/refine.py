"""Commands that build, validate and query the silver and gold layers."""

from argparse import Namespace

from riskloom import schemas
from riskloom.cli import arguments
from riskloom.operators import checks, feature_store
from riskloom.operators.hourly import hourly_metrics, labelled_fraud_rate
from riskloom.operators.risk_rules import RiskRules
from riskloom.operators.silver import stage
from riskloom.plans import gold
from riskloom.plans import refresh as jobs
from riskloom.plans.assertions import run_assertions
from riskloom.plans.lakehouse import Lakehouse
from riskloom.sources import catalog
from riskloom.sources.files import read_files, read_merchant_csv


def add_commands(commands: arguments.Commands) -> None:
    command = commands.add(refresh)
    command.add_argument("--merchants", required=True, help="the merchant list as CSV")
    arguments.add_share_mode(command)
    arguments.add_as_of(command)

    arguments.add_as_of(commands.add(refresh_changed_users))

    command = commands.add(extend_history)
    command.add_argument(
        "times", nargs="+", type=arguments.moment, help="refresh times (ISO 8601)"
    )
    arguments.add_share_mode(command)

    command = commands.add(export_features)
    command.add_argument(
        "--expiry",
        type=arguments.seconds,
        default=feature_store.TIME_TO_LIVE,
        help="in seconds",
    )
    arguments.add_as_of(command)

    command = commands.add(check_freshness)
    command.add_argument(
        "--max-age",
        type=arguments.seconds,
        default=checks.MAX_BRONZE_AGE,
        help="in seconds",
    )
    arguments.add_as_of(command)

    command = commands.add(check_data)
    command.add_argument(
        "--labels", help="Parquet files of fraud feedback, for real fraud rates"
    )
    arguments.add_as_of(command)

    command = commands.add(register_bronze)
    command.add_argument(
        "--name", default="bronze_transactions", help="the table's SQL name"
    )

    command = commands.add(sql)
    command.add_argument(
        "statement", help="may use bronze_*, silver_*, gold_*, live_*, predictions"
    )
    command.add_argument("--rows", type=int, default=20, help="how many rows to show")
    command.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    arguments.add_share_mode(command)
    arguments.add_as_of(command)


def refresh(lake: Lakehouse, args: Namespace) -> None:
    """Rebuild gold from bronze, run the assertions, and export the features if they pass."""
    merchants = read_merchant_csv(lake.spark, args.merchants)
    rules = RiskRules(share=args.intl_share)
    result = jobs.refresh(lake, lake.bronze.read(), merchants, args.as_of, rules)
    if result.failed_checks:
        raise jobs.ChecksFailedError(result.failed_checks)
    print(f"exported {result.exported_users} users")


def refresh_changed_users(lake: Lakehouse, args: Namespace) -> None:
    """Incrementally update gold features for users with new payments since the last refresh."""
    gold.refresh_changed_users(lake.bronze.read(), lake.features, args.as_of)


def extend_history(lake: Lakehouse, args: Namespace) -> None:
    """Append risk profile snapshots as of the given times to the profile history."""
    rules = RiskRules(share=args.intl_share)
    gold.append_profile_history(
        lake.bronze.read(), lake.profile_history, args.times, rules
    )


def export_features(lake: Lakehouse, args: Namespace) -> None:
    """Write the gold features to the online feature store."""
    user_count = gold.export_features(
        lake.features, lake.feature_store, args.as_of, args.expiry
    )
    print(f"exported {user_count} users")


def check_freshness(lake: Lakehouse, args: Namespace) -> None:
    """Fail unless payments have landed in bronze recently."""
    jobs.require_fresh(lake.bronze.read(), args.as_of, args.max_age)
    print("bronze is fresh")


def check_data(lake: Lakehouse, args: Namespace) -> None:
    """Run the 13 data quality assertions, save and show the report, and fail on any violation."""
    bronze = lake.bronze.read()
    if args.labels is None:
        hourly = hourly_metrics(stage(bronze))
    else:
        labels = read_files(lake.spark, args.labels, schemas.FRAUD_LABEL_SCHEMA)
        hourly = labelled_fraud_rate(stage(bronze), labels)
    failed_checks = run_assertions(lake, bronze, hourly, args.as_of)
    lake.assertion_report.read().orderBy("check_name").show(truncate=False)
    if failed_checks:
        raise jobs.ChecksFailedError(failed_checks)


def register_bronze(lake: Lakehouse, args: Namespace) -> None:
    """Register bronze as an external table in the session catalog."""
    catalog.register_table(lake.bronze, args.name)


def sql(lake: Lakehouse, args: Namespace) -> None:
    """Run a SQL statement against the published layers and other lakehouse tables."""
    for name, table in lake.tables().items():
        if name in args.statement.lower() and table.folders():
            table.read().createOrReplaceTempView(name)
    jobs.publish_layers(lake, lake.bronze.read(), args.as_of)
    result = lake.spark.sql(args.statement)
    if args.output is None:
        result.show(args.rows, truncate=False)
    else:
        result.write.parquet(args.output)
