import os

from starmart.jobs import SourceModel
from starmart.plans import analysis, dashboard

from .conftest import AS_OF, rows


def test_approximate_counts_stay_within_two_percent(spark, data_root):
    m = SourceModel(spark, os.path.join(data_root, "sf0.01"), AS_OF)
    approx = dashboard.approx_dashboard_kpis(m.fact_sales).first()
    exact = dashboard.dashboard_kpis(m.fact_sales).first()
    assert approx.total_sales == exact.total_sales and approx.total_quantity == exact.total_quantity
    for field in ("total_customers", "total_orders"):
        assert abs(approx[field] - exact[field]) <= 0.02 * exact[field]
    months = {(y, mo): n for y, mo, n in rows(analysis.approx_monthly_active_customers(m.fact_sales))}
    for y, mo, _, n, _ in rows(analysis.monthly_trend(m.fact_sales)):
        assert abs(months[(y, mo)] - n) <= 0.02 * n
