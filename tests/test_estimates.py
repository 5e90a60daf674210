"""Tests that sketch-based approximations are within tolerance of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from rentmart.expected import with_views
from rentmart.payments.estimates import (
    QUANTILES,
    approx_distinct_payers,
    approx_receipt_quantiles,
)
from tests.support.comparison import collect_sorted_rows, run_sql
from tests.support.stores import write_store

RECEIPTS_SQL = """(
    SELECT
      *,
      date_trunc('month', transactiondate)::DATE AS month,
      nullif(lower(trim(paymentmode, ' ')), '') AS mode
    FROM live_receipts WHERE transactiondate IS NOT NULL
)"""


@pytest.fixture(params=["large_sample_store", "awkward_store"])
def store(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_payers_within_tolerance_at_each_rollup_level(spark, store):
    exact_sql = f"""
        SELECT
          ['mode', 'month', NULL, 'total'][grouping(month, mode) + 1],
          month, mode, count(*), count(DISTINCT tenancyid)
        FROM {RECEIPTS_SQL} WHERE tenancyid IS NOT NULL GROUP BY ROLLUP (month, mode)
    """
    expected = collect_sorted_rows(run_sql(store, with_views(exact_sql)))
    for row, expected_row in zip(
        collect_sorted_rows(approx_distinct_payers(spark, store)), expected, strict=True
    ):
        assert row[:-1] == expected_row[:-1]
        assert row[-1] == pytest.approx(expected_row[-1], rel=0.05, abs=2)


def test_approx_quantiles_within_rank_tolerance(spark, store):
    exact_sql = f"""
        SELECT month, mode, list(receiptamount ORDER BY receiptamount)
        FROM {RECEIPTS_SQL} WHERE receiptamount IS NOT NULL GROUP BY 1, 2
    """
    expected = collect_sorted_rows(run_sql(store, with_views(exact_sql)))
    estimated = collect_sorted_rows(approx_receipt_quantiles(spark, store))
    for row, (month, mode, amounts) in zip(estimated, expected, strict=True):
        count = len(amounts)
        assert row[:5] == (month, mode, count, amounts[0], amounts[-1])
        for quantile, estimate in zip(QUANTILES.values(), row[5:], strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_approx_distinct_payers_returns_zero_for_empty_input(spark, tmp_path):
    estimates_df = approx_distinct_payers(spark, write_store(tmp_path))
    assert collect_sorted_rows(estimates_df) == [("total", None, None, 0, 0)]
