"""Every job with reference SQL returns the same rows as that SQL in DuckDB.

Run over the sf0.01 tables and over the small odd copy (NULLs, repeated rows
and repeated keys) when it is present.
"""

from __future__ import annotations

import os

import pytest

from farelake import jobs
from farelake.sql_reference import REFERENCE_SQL
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

NAMES = sorted(n for n in REFERENCE_SQL if hasattr(jobs, n))
SETS = [s for s in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), s))]
_DUCKS = {}


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, table_set):
    folder = os.path.join(data_root(), table_set)
    duck = _DUCKS.setdefault(folder, duck_for(folder))
    df = getattr(jobs, name)(spark, folder)
    expected = duck.sql(REFERENCE_SQL[name])
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)
