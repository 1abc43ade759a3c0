"""Test that every built-in query with a DuckDB reference statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tastetrail.plans import QUERY_MODULES, ratings, recommender, segments, traffic
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    getattr(module, name.removesuffix("_SQL").lower()): statement
    for module in QUERY_MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def check(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.fixture(scope="class")
def outcomes(spark, any_dir):
    """Yield a comparison future per query for one dataset. They run concurrently because each uses only a core or two."""
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(check, spark, query, any_dir) for query in SQL_BY_QUERY}
    pool.shutdown(cancel_futures=True)


class TestEveryQuery:
    @parametrize_queries(*SQL_BY_QUERY)
    def test_matches_reference_sql(self, outcomes, query):
        outcomes[query].result()


@pytest.mark.usefixtures("no_broadcast")
@parametrize_queries(
    traffic.rank_hosts,
    traffic.day_hour_grid,
    ratings.baseline_metrics,
    recommender.regression_metrics,
    recommender.ranking_metrics,
    segments.segment_genre_report,
)
def test_matches_reference_sql_with_broadcast_disabled(spark, awkward_dir, query):
    check(spark, query, awkward_dir)


@parametrize_queries(
    traffic.with_event_time,
    traffic.top_domains_with_others,
    traffic.host_sessions,
    ratings.infer_csv_types,
)
def test_matches_reference_sql_with_ansi_disabled(spark, set_conf, awkward_dir, query):
    set_conf("spark.sql.ansi.enabled", "false")
    check(spark, query, awkward_dir)
