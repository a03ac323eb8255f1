"""Test the bitmap prefilter that avoids shuffling rows with no matching key."""

import pytest

from tests.support import assert_same_rows
from tripyard.llm import screening
from tripyard.llm.screening import prefilter_by_keys
from tripyard.operators.frames import create_literal_df


@pytest.mark.parametrize(("max_bytes", "least_cleared"), [(2**20, 0.96), (4096, 0.5)])
def test_no_false_negatives_regardless_of_bitmap_saturation(
    spark, monkeypatch, max_bytes, least_cleared
):
    monkeypatch.setattr(screening, "MAX_BITMAP_BYTES", max_bytes)
    unmatched, candidates = prefilter_by_keys(
        spark.range(100_000), spark.range(20_000), ["id"]
    )
    unmatched, candidates = (
        [row.id for row in df.collect()] for df in (unmatched, candidates)
    )
    assert sorted(unmatched + candidates) == list(range(100_000))
    assert min(unmatched) >= 20_000 and len(unmatched) > least_cleared * 80_000


def test_null_keys_match_and_empty_key_set_matches_nothing(spark):
    matching_rows = [(None, "a"), (None, "a"), (1, None)]
    other_rows = [(1, "a"), (None, None)]
    df = create_literal_df(
        spark, matching_rows + other_rows, "number long, name string"
    )
    unmatched_df, candidates_df = prefilter_by_keys(
        df, df.filter("isnull(number) != isnull(name)"), df.columns
    )
    assert_same_rows(unmatched_df, other_rows)
    assert_same_rows(candidates_df, matching_rows)
    assert_same_rows(
        prefilter_by_keys(df, df.limit(0), df.columns).cleared,
        matching_rows + other_rows,
    )
