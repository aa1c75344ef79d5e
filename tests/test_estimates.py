"""Test that approximate aggregates stay within their error bounds of the exact results."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import quarter

from gridorders.analytics.estimates import (
    approx_requesting_units,
    approx_travel_quantiles,
    units_by_period,
)
from tests.builders import (
    generate_edge_case_tables,
    sources,
    collect_tuples,
    write_tables,
)
from tests.comparison import run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, tmp_path):
    if request.param == "sample":
        return data_dir / "sf0.1"
    return write_tables(tmp_path, generate_edge_case_tables(seed=5))


def by_first_two_columns(folder, query):
    rows = (tuple(row.values()) for row in run_sql(folder, query).to_pylist())
    return {row[:2]: row[2:] for row in rows}


def test_approx_requesting_units_within_error_bound(spark, folder):
    exact = by_first_two_columns(
        folder,
        """SELECT region_code, period_name, count(*), count(DISTINCT unit_id)
           FROM (SELECT *, unnest([strftime(created_at, '%Y-%m'), 'all']) AS period_name
                 FROM service_orders LEFT JOIN localities USING (locality_id))
           WHERE created_at IS NOT NULL AND unit_id IS NOT NULL GROUP BY ALL""",
    )
    for region, period, row_count, estimate in collect_tuples(
        approx_requesting_units(spark, folder)
    ):
        exact_rows, exact_units = exact.pop((region, period))
        assert row_count == exact_rows and abs(estimate - exact_units) <= max(
            2, 0.05 * exact_units
        )
    assert not exact


def test_stored_monthly_sketches_roll_up_to_quarters(spark, tmp_path):
    orders = [
        {"order_no": month, "unit_id": unit, "created_at": datetime(2025, month, 1)}
        for month, unit in [(1, 10), (2, 10), (3, 11), (4, 10)]
    ]
    approx_requesting_units(spark, sources(spark, service_orders=orders), str(tmp_path))
    sketches = spark.read.parquet(str(tmp_path)).withColumn(
        "period_name", quarter("month_start")
    )
    assert sorted(collect_tuples(units_by_period(sketches).drop("region_code"))) == [
        (1, 3, 2),
        (2, 1, 1),
    ]


def test_approx_travel_quantiles_within_rank_error_bound(spark, folder):
    exact = by_first_two_columns(
        folder,
        """SELECT crew_type, date_trunc('month', service_started_at)::DATE,
                  list_sort(list(km_end - km_start))
           FROM dispatches WHERE service_started_at IS NOT NULL
            AND isfinite(km_start) AND isfinite(km_end) AND km_end >= km_start GROUP BY ALL""",
    )
    for crew_type, month, count, *estimates in collect_tuples(
        approx_travel_quantiles(spark, folder)
    ):
        (distances,) = exact.pop((crew_type, month))
        assert count == len(distances) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(np.array(distances) == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.002 * count + 1
    assert not exact
