"""Physical plans stay JVM-side, avoid Cartesian products and push work to the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import sample
from mercato import jobs

NAMES = [
    "final_items", "customer_locations", "order_details", "customer_category_purchases", "state_orders",
    "product_revenue_contribution", "seller_performance", "monthly_sales", "profile_raw_tables", "reconcile_audit",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sample("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan holds {bad}"


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.price_range(spark, sample("sf0.001")))
    scans = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert scans and all("shipping_limit_date" not in s and "product_id" not in s for s in scans)
