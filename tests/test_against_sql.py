"""Every job that has a SQL statement of its result agrees with DuckDB running that statement.

Run on sf0.01 and on the odd tables (nulls, repeated rows, repeated keys, a hot customer).
"""

from __future__ import annotations

import decimal

import pytest

from cartwheel import jobs
from cartwheel.plans import constraints, feed_checks, layout, quality, reports, sales
from conftest import as_multiset, data_dir, duck_over

SQL = {name[:-4].lower(): getattr(module, name)
       for module in (reports, sales, feed_checks, layout, quality, constraints)
       for name in dir(module) if name.endswith("_SQL")}
SQL.pop("spend_view_template", None)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.001"))
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_equals_sql(spark, folder, name):
    path = data_dir(folder)
    got = [tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, path).collect()]
    want = [tuple(_norm(x) for x in r) for r in duck_over(path).sql(SQL[name]).fetchall()]
    assert len(got) > 0 or name in {"missing_customer_emails"}
    assert as_multiset(got) == as_multiset(want)


@pytest.mark.parametrize("name", ["monthly_sales", "latest_order_per_customer",
                                  "orders_newest_first"])
def test_row_order(spark, name):
    """Ordered reports come back in their stated order."""
    rows = getattr(jobs, name)(spark, data_dir("odd")).collect()
    if name == "monthly_sales":
        months = [r["month"] for r in rows]
        dated = [m for m in months if m is not None]
        assert dated == sorted(dated) and months[len(dated):] == [None] * (len(months) - len(dated))
    elif name == "latest_order_per_customer":
        dates = [r["latest_order_date"] for r in rows]
        nulls = sum(d is None for d in dates)
        assert dates[:nulls] == [None] * nulls
        assert dates[nulls:] == sorted(dates[nulls:], reverse=True)
    else:
        want = duck_over(data_dir("odd")).sql(sales.ORDERS_NEWEST_FIRST_SQL).fetchall()
        assert [tuple(r) for r in rows] == [tuple(r) for r in want]
