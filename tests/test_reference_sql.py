"""Every job that has reference SQL returns the same rows as the SQL."""

from __future__ import annotations

import pytest

from barwise.plans import imported, market, runs, streams
from barwise.plans.oracle import reference_sql
from tests.frames import diff_rows, duck, rows_of

JOBS = {}
for module in (market, runs, imported, streams):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))

JSON_COLUMNS = {"ingest_advice_log": ("extras",)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, name, folder):
    import os
    from tests.conftest import data_root
    sf_dir = os.path.join(data_root(), folder)
    sql = reference_sql()[name]
    got_df = JOBS[name](spark, sf_dir)
    got = got_df.toPandas()
    want = duck(sf_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    problems = diff_rows(rows_of(got, JSON_COLUMNS.get(name, ())), rows_of(want, JSON_COLUMNS.get(name, ())))
    assert not problems, "\n".join(problems)
