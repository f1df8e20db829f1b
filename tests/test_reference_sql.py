"""Each job with reference SQL returns what the SQL returns (DuckDB over the same tables)."""

import datetime
import decimal

import duckdb
import pytest

from tillwise.plans import auditing, deciding, modelling, publishing, reporting, serving
from tillwise.plans.reference_sql import reference_sql, reference_sql_names

JOBS = {}
for module in (auditing, modelling, reporting, publishing, deciding, serving):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))
JOBS["lookup_inventory_rows"] = auditing.lookup_inventory_rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    """Rows in a fixed order, sorted by their other values before their floats."""
    rows = (tuple(_norm(v) for v in r) for r in rows)
    return sorted(rows, key=lambda r: (repr([v for v in r if not isinstance(v, float)]), [v for v in r if isinstance(v, float)]))


def _expected(rows):
    """Rows to compare with: sums of floats may differ in their last digits."""
    return [tuple(pytest.approx(v, rel=1e-10, abs=1e-10) if isinstance(v, float) else v for v in r) for r in _rows(rows)]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder_name):
    from tests.conftest import DATA

    folder = str(DATA / folder_name)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("store_locations", "inventory", "sales_transactions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(reference_sql(name))
    want_cols = [c[0] for c in cur.description]
    want = _expected(cur.fetchall())
    df = JOBS[name](spark, folder)
    assert df.columns == want_cols
    assert _rows(df.collect()) == want
