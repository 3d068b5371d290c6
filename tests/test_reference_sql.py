"""Every job with reference SQL returns what that SQL states, at the sf0.01 tables."""

from __future__ import annotations

import pytest

from inboxlens import oracles
from inboxlens.plans import runs

from conftest import assert_same_rows, duck_rows

SQL = oracles.all_sql()
JOB_NAMES = {"threads": "threads_all"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    job = getattr(runs, JOB_NAMES.get(name, name))
    assert_same_rows(job(spark, sf001).collect(), duck_rows(sf001, SQL[name]))
