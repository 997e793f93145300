from riskloom.queries import hours
from riskloom.queries.common import STAGED_SQL, json_fields_sql
from riskloom.queries.intake import PUBLISHED_MESSAGES_SQL
from tests.comparing import assert_matches_sql, run_sql


def test_gold_and_dead_letters_reconcile_with_feed_after_each_batch(spark, data_dir):
    result = hours.feed_to_gold(spark, data_dir)
    for round_no, received_filter in enumerate(
        ("received_at < '2024-01-31 00:00:00+00'", "true"), 1
    ):
        gold = result.filter(f"round_no = {round_no}")
        expected_sql = f"""
        WITH raw_transactions AS (
            SELECT {json_fields_sql()}, received_at AS kafka_ts, received_at AS loaded_at
            FROM (SELECT *, try(json(json_text)) AS doc FROM payment_feed WHERE {received_filter})
            WHERE line_id IN (
                SELECT line_id FROM ({PUBLISHED_MESSAGES_SQL}) WHERE topic = 'transactions.raw'
            )
        ), {STAGED_SQL}
        SELECT date_trunc('hour', event_at) AS hour_bucket, count(*) AS tx_count,
            sum(amount) AS total_amount, count(DISTINCT user_id) AS unique_users
        FROM staged GROUP BY 1"""
        actual = gold.select("hour_bucket", "tx_count", "total_amount", "unique_users")
        assert_matches_sql(actual, expected_sql, data_dir)
        line_count_df = gold.selectExpr(
            "sum(tx_count) + max(refused_count + rejected_count) AS lines"
        )
        assert [line_count_df.first().asDict()] == run_sql(
            f"SELECT count(*) AS lines FROM payment_feed WHERE {received_filter}",
            data_dir,
        )
