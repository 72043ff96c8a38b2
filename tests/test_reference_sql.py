"""Every query with DuckDB reference SQL returns the same rows as that SQL.

Runs on the sf0.01 sample and on the folder of odd rows (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import pytest

from prodlens.expected import reference_sql
from prodlens.plans import jobs
from tests.frames import assert_same_rows, duckdb_rows

REFERENCE = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    ref_cols, ref_rows = duckdb_rows(REFERENCE[name], data_dir)
    assert_same_rows(df.collect(), df.columns, ref_rows, ref_cols, name)
