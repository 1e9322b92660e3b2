"""Distinct-count estimates against exact counts, within their allowed error."""

import os

import pytest

from eddy.plans import statuses, statuses_sql
from tests.oracle import duckdb_rows

FOLDERS = ["sf0.01", "odd"]

HOURLY_AUTHORS_EXACT_SQL = f"""
WITH {statuses_sql._STATUS}
SELECT date_trunc('hour', created_at) AS hour, count(*) AS statuses, count(DISTINCT s.user.id) AS authors
FROM d WHERE created_at IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_authors_within_error(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = {h.replace(tzinfo=None): (n, a) for h, n, a in duckdb_rows(path, HOURLY_AUTHORS_EXACT_SQL)[1]}
    got = {r.hour: (r.statuses, r.authors_estimate) for r in statuses.approx_hourly_authors(spark, path).collect()}
    assert set(got) == set(exact)
    for hour, (n, est) in got.items():
        want_n, authors = exact[hour]
        assert n == want_n
        assert abs(est - authors) <= 0.05 * authors + 2, (hour, est, authors)
