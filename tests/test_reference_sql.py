"""Every query with reference SQL returns the same rows as DuckDB does.

Runs at sf0.01 and on the table copy with nulls, repeated rows and
repeated keys (``odd``).
"""

from __future__ import annotations

import os

import pytest

from loanlens.plans import arrears, dashboard, insights, model, preparation, quality, repayment, reports
from loanlens.plans.common import reference_sql, reference_sql_names
from tests.compare import assert_same, duck
from tests.conftest import data_dir

JOBS = {}
for module in (arrears, dashboard, insights, model, preparation, quality, repayment, reports):
    for name in reference_sql_names():
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)

NAMES = sorted(JOBS)


def test_every_reference_sql_has_a_job():
    assert set(reference_sql_names()) == set(NAMES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    tables_dir = os.path.join(data_dir(), folder)
    con = duck(tables_dir)
    assert_same(JOBS[name](spark, tables_dir), con, reference_sql(name))
