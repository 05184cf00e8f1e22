"""Every job with an SQL statement of its result matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from shelfwise.plans import jobs, oracle
from tests.compare import diff, duckdb_rows

# Jobs whose SQL constant is named after another job.
SAME_SQL = {
    "approx_top_sellers": "TOP_SELLERS_SQL",
    "ledger_csv_load": "SALES_LEDGER_SQL",
    "recommendations_csv_export": "BASELINE_RECOMMENDATIONS_SQL",
}


def _cases():
    cases = []
    for const in dir(oracle):
        if const.endswith("_SQL") and hasattr(jobs, const[:-4].lower()):
            cases.append((const[:-4].lower(), const))
    cases += list(SAME_SQL.items())
    return sorted(cases)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,const", _cases())
def test_job_matches_sql(spark, data_root, folder, name, const):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(data_dir, getattr(oracle, const))
    assert list(df.columns) == cols
    problem = diff(rows, expected)
    assert not problem, problem
