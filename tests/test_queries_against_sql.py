"""Compare every query that has reference SQL against it on sample, edge-case and empty tables."""

import sys
from datetime import datetime, timezone

import pytest

from deskflow.queries import available_queries, silver
from tests.compare import assert_matches_sql

QUERIES = available_queries()
SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(on_all_tables, name):
    def check(spark, data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL_BY_QUERY[name])

    on_all_tables(check)


def test_valid_trades_match_reference_sql_and_share_ingest_timestamp(on_all_tables):
    def check(spark, data_dir):
        start_time = datetime.now(timezone.utc)
        trades_df = silver.silver_valid_trades(spark, data_dir)
        assert_matches_sql(
            trades_df.drop("ingested_at"), data_dir, silver.UNSTAMPED_VALID_TRADES_SQL
        )
        timestamps = trades_df.select("ingested_at").distinct().collect()
        assert len(timestamps) <= 1
        assert all(
            start_time <= datetime.fromisoformat(timestamp)
            for (timestamp,) in timestamps
        )

    on_all_tables(check)
