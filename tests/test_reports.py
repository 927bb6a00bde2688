"""Exports, previews, estimates and search reports against plain counting."""

from __future__ import annotations

import json
from collections import defaultdict
from encore.plans import factor_jobs, profile_jobs
from encore.sources.factors import read_user_factors
from encore.sources.plays import read_split, read_splits


def test_exported_vectors_are_those_of_the_test_users(spark, sf0001):
    wanted = {r.user_id for r in read_split(spark, sf0001, "test").collect()}
    vectors = {r.user_id: list(r.features) for r in read_user_factors(spark, sf0001).collect() if r.user_id in wanted}
    found = {r.user_id: json.loads(r.features) for r in factor_jobs.export_split_user_factors(spark, sf0001).collect()}
    assert vectors and found.keys() == vectors.keys()
    assert all(max(abs(a - b) for a, b in zip(found[u], v)) < 1e-6 for u, v in vectors.items())


def test_preview_returns_rows_of_the_table(spark, sf0001):
    rows = [tuple(r) for r in profile_jobs.preview_plays(spark, sf0001, 7).collect()]
    assert len(rows) == 7 and set(rows) <= {tuple(r) for r in read_split(spark, sf0001, "train").collect()}


def test_estimates_are_close(spark, sf001):
    users = {r.split: r for r in profile_jobs.approx_distinct_users_per_split(spark, sf001).collect()}
    quantiles = defaultdict(dict)
    for r in profile_jobs.approx_play_count_quantiles(spark, sf001).collect():
        quantiles[r.split][r.q] = r.value
    for name, df in read_splits(spark, sf001).items():
        rows = df.collect()
        exact = len({r.user_id for r in rows} - {None})
        assert users[name].n_rows == len(rows) and abs(users[name].approx_users - exact) <= max(2, 0.05 * exact)
        counts = sorted(r["count"] for r in rows if r["count"] is not None)
        for q, value in quantiles[name].items():
            below, upto = sum(c < value for c in counts), sum(c <= value for c in counts)
            assert below - 1 - 1e-3 * len(counts) <= q * len(counts) <= upto + 1 + 1e-3 * len(counts)
