"""Tests for data quality audits on small inputs with hand-computed results."""

from tests.support import assert_same_rows, make_trips_df
from tripyard.quality.audits import find_tip_corrections
from tripyard.services import YELLOW


def test_tip_correction_requires_later_value_absent_from_first_file(spark):
    tips_by_vendor = {
        1: [(None, "01"), (3.5, "02")],
        2: [(1.0, "01"), (2.0, "01"), (1.0, "02")],
        3: [(1.0, "01"), (3.0, "01"), (2.0, "02")],
        4: [(None, "01"), (float("nan"), "02")],
    }
    trips = [
        {"vendorid": vendor, "tip_amount": tip, "file_month": f"2019-{month}-01"}
        for vendor, tips in tips_by_vendor.items()
        for tip, month in tips
    ]
    actual = find_tip_corrections(make_trips_df(spark, YELLOW, *trips), YELLOW)
    expected = [(2, 3.5, 3.5), (3, 1.0, 3.0)]
    assert_same_rows(actual.select("row_count", "lowest_tip", "highest_tip"), expected)
