"""Every report with a fully determined result equals its independent DuckDB statement."""

import os

import pytest

from cafeflow.operators import reference_sql, reference_sql_names
from cafeflow.plans import reports
from tests.conftest import as_bag, duck

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_report_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    df = getattr(reports, name)(spark, path)
    cur = duck(path).execute(reference_sql(name))
    expected = as_bag(cur.fetchall())
    assert df.columns == [d[0] for d in cur.description]
    assert as_bag(df.collect()) == expected
