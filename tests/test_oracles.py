"""Each job with a SQL statement of its result agrees with DuckDB over the same tables."""

import pytest

from roamrank import queries as q
from roamrank.sql_statements import BY_QUERY
from tests.compare import assert_same, duck

QUERY_FUNCTIONS = {
    "fetch_health_stream": q.fetch_health_stream,
    "search_counts_stream": q.search_counts_stream,
    "speed_ingest": q.speed_ingest,
    "visa_ingest": q.visa_ingest,
}


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_sql(spark, sf001, name):
    fn = QUERY_FUNCTIONS.get(name) or getattr(q, name)
    assert_same(fn(spark, sf001), duck(sf001), BY_QUERY[name])


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_sql_on_odd_rows(spark, sf001, name):
    odd = sf001.replace("sf0.01", "odd")
    fn = QUERY_FUNCTIONS.get(name) or getattr(q, name)
    assert_same(fn(spark, odd), duck(odd), BY_QUERY[name])
