"""The comparison of conditions under many analysis choices, against a plain version of each."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from eyeflow.operators.choices import compare_under_choices

STARTS, LIMITS, MEASURES = (367, 400), (0.4, 1.0), ("Prop", "Elog", "ArcSin")


@pytest.fixture(scope="module")
def samples():
    """Made-up samples of six children with eight trials each; some trials are lost altogether."""
    rng = np.random.default_rng(5)
    rows = []
    for child, trial in product(range(6), range(8)):
        if child == 5 and trial % 2:
            continue  # this child has no mixed trials
        loss = rng.choice([0.0, 0.3, 0.6, 1.0], p=[0.3, 0.3, 0.3, 0.1])
        for time in range(300, 2100, 33):
            target, distractor = [(1, 0), (0, 1), (0, 0), (None, None)][rng.choice(4, p=[0.5, 0.3, 0.15, 0.05])]
            rows.append((f"{child}_{trial}", f"c{child}", "Mixed" if trial % 2 else "Single", time, bool(rng.random() < loss), target, distractor))
    return pd.DataFrame(rows, columns=["trial_unique", "study_id", "trial_type", "time_from_zero", "trackloss", "target_look", "distractor_look"])


def plain(samples, start, limit, away_lost, measure):
    """Differences between the conditions, one for each child with two usable trials of both."""
    values = {}
    for (_, child, kind), own in samples[samples.time_from_zero.between(start, 1999)].groupby(["trial_unique", "study_id", "trial_type"]):
        target = own.target_look == 1
        lost = own.trackloss | (away_lost & ~target & (own.distractor_look != 1))
        n, y = (~lost).sum(), (target & ~lost).sum()
        if n and lost.mean() <= limit:
            value = {"Prop": y / n, "Elog": np.log((y + 0.5) / (n - y + 0.5)), "ArcSin": np.arcsin(np.sqrt(y / n))}[measure]
            values.setdefault((child, kind), []).append(value)
    mean = {key: np.mean(own) for key, own in values.items() if len(own) >= 2}
    return [mean[child, "Mixed"] - mean[child, "Single"] for child in samples.study_id.unique() if {(child, "Mixed"), (child, "Single")} <= mean.keys()]


def compared(spark, frame):
    schema = "trial_unique string, study_id string, trial_type string, time_from_zero long, trackloss boolean, target_look double, distractor_look double"
    rows = [tuple(None if pd.isna(v) else v for v in row) for row in frame.astype(object).itertuples(index=False)]
    found = compare_under_choices(spark.createDataFrame(rows, schema), "Mixed", "Single", STARTS, 2000, LIMITS, MEASURES, 2).collect()
    return {(r["window_start"], r["max_loss"], r["away_lost"], r["measure"]): r for r in found}


def test_every_combination_equals_a_separate_analysis(spark, samples):
    found = compared(spark, samples)
    assert set(found) == set(product(STARTS, LIMITS, (True, False), MEASURES))
    sizes = set()
    for choice, row in found.items():
        own = plain(samples, *choice)
        sizes.add(len(own))
        assert row["n"] == len(own)
        assert row["mean_diff"] == (pytest.approx(np.mean(own)) if own else None)
        assert row["sd_diff"] == (pytest.approx(np.std(own, ddof=1)) if len(own) > 1 else None)
        if len(own) > 1:
            assert row["t"] == pytest.approx(np.mean(own) / np.std(own, ddof=1) * np.sqrt(len(own)))
    assert len(sizes) > 1


def test_combinations_without_pairs_stay_in_the_report(spark, samples):
    found = compared(spark, samples[samples.study_id == "c5"])
    assert len(found) == 24
    assert all(row["n"] == 0 and row["mean_diff"] is None and row["p_value"] is None for row in found.values())
