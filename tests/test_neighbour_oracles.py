"""Exact neighbours and the five-neighbour vote against independently written DuckDB statements."""

from __future__ import annotations

from paxcast.plans import model_jobs as mj
from tests.oracle import assert_same, duck_connection


def test_nearest_neighbours_match_reference_sql(spark, sf_tiny):
    assert_same(mj.nearest_training_rows(spark, sf_tiny), duck_connection(sf_tiny), mj.nearest_neighbors_sql())


def test_knn_votes_match_reference_sql(spark, sf_tiny):
    assert_same(mj.classify_knn(spark, sf_tiny), duck_connection(sf_tiny), mj.classify_knn_sql())
