"""The capture-gap model: rates against a brute-force count, and a held-out score."""

import pandas as pd
import pytest

from tillwise.plans import capture_gap
from tillwise.plans.frames import RetailFrames


def test_rates_match_brute_force_and_auc_is_scored(spark, small_dir):
    out = capture_gap.capture_gap_model(spark, small_dir).toPandas()
    fact = capture_gap.gap_features(RetailFrames(spark, small_dir).fact).toPandas()
    for feature in capture_gap.FEATURES:
        want = fact.groupby(feature)["label"].agg(["count", "sum"])
        got = out[out.feature == feature].set_index("value")
        assert set(got.index) == set(want.index)
        for value, row in want.iterrows():
            assert got.loc[value, "rows"] == row["count"]
            assert got.loc[value, "incomplete_rows"] == row["sum"]
    auc = out["heldout_auc"].iloc[0]
    assert 0.0 <= auc <= 1.0
    assert out["coefficient"].notna().all()
