"""Every analysis with reference SQL returns the same rows as that SQL on the shared tables.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.001`` is the smallest clean scale.
"""

from __future__ import annotations

import importlib

import pytest

from eventide.jobs import all_jobs
from tests.conftest import assert_same_rows, data_dir, duck_over

FAMILIES = ["behavior", "journeys", "event_table", "feed", "weblog", "marketing", "ads", "logins", "orders", "payments"]


def _cases():
    for family in FAMILIES:
        sql = importlib.import_module(f"eventide.plans.{family}_sql")
        for name in sorted(dir(sql)):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[:-4].lower()
                yield pytest.param(query, getattr(sql, name), id=query)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", list(_cases()))
def test_matches_reference_sql(spark, scale, query, sql):
    tables = data_dir(scale)
    actual = all_jobs()[query](spark, tables).toPandas()
    expected = duck_over(tables).sql(sql).df()
    assert_same_rows(actual, expected)
