"""Check that queries match their reference SQL on both sample and edge-case data."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom import queries
from riskloom.queries import intake, online_store
from tests.comparing import assert_matches_sql


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and query.__module__ == module.__name__ and not name.startswith("_"):
                yield name, (query, sql)


QUERIES = dict(_discover_queries_with_sql())


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, request):
    """Run the selected comparisons concurrently, since each one alone leaves most cores idle."""

    def compare(query, sql):
        assert_matches_sql(query(spark.newSession(), data_dir), sql, data_dir)

    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    query_names = {
        spec.params.get("query_name") for spec in callspecs if spec
    } & QUERIES.keys()
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, *QUERIES[name]) for name in query_names}


@pytest.mark.parametrize("query_name", QUERIES)
def test_query_matches_reference_sql(comparisons, query_name):
    comparisons[query_name].result()


def test_published_messages_match_sql_and_are_partitioned_by_key(spark, data_dir):
    published_df = intake.publish_transactions(spark, data_dir)
    assert_matches_sql(
        published_df.drop("partition_id"), intake.PUBLISHED_MESSAGES_SQL, data_dir
    )

    partition_by_key = {}
    for row in published_df.collect():
        assert (
            0
            <= row.partition_id
            < {"transactions.raw": 10, "transactions.dlq": 3}[row.topic]
        )
        if row.msg_key is not None:
            expected_id = partition_by_key.setdefault(
                (row.topic, row.msg_key), row.partition_id
            )
            assert row.partition_id == expected_id


def test_dead_letters_restore_rejected_payments(spark, data_dir):
    restored_df = intake.dead_letter_sink(spark, data_dir).drop("msg_value")
    assert_matches_sql(restored_df, intake.REJECTED_PAYMENTS_SQL, data_dir)


def test_store_after_export_matches_sql(spark, data_dir):
    store_df = online_store.feature_export(spark, data_dir).drop("cache_value")
    assert_matches_sql(store_df, online_store.STORE_AFTER_EXPORT_SQL, data_dir)
