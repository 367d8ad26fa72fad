"""Clusters against all ways to swap conditions; looks and latencies of hand-made trials."""

from itertools import product

import numpy as np
import pytest

from eyeflow.operators import clusters
from eyeflow.operators.clusters import time_clusters
from eyeflow.operators.looks import mean_latencies, shift_latencies, successive_looks

#: Two-sided 5 % limits of Student's t for 6 and 7 degrees of freedom.
LIMITS = {7: 2.4469118487916806, 8: 2.3646242510102993}


def cluster_sums(table):
    """(first bin, last bin, sum) of each cluster of a children x bins table with gaps."""
    found, before = [], 0
    for at, column in enumerate(table.T):
        d = column[~np.isnan(column)]
        t = d.mean() / (d.std(ddof=1) / np.sqrt(len(d)))
        side = np.sign(t) * (abs(t) > LIMITS[len(d)])
        if side and side == before:
            found[-1] = (found[-1][0], at, found[-1][2] + t)
        elif side:
            found.append((at, at, t))
        before = side
    return found


@pytest.fixture(scope="module")
def differences():
    rng = np.random.default_rng(11)
    table = rng.normal(0, 0.2, (8, 12)) + rng.normal(0, 0.1, (8, 1))
    table[:, 3:7] += 0.25
    table[:, 9] -= 0.4
    table[2, 5] = np.nan
    return table


@pytest.mark.parametrize(("swaps", "error"), [(4096, 1e-9), (128, 0.15)])
def test_clusters_equal_full_enumeration(spark, monkeypatch, differences, swaps, error):
    """With 128 swaps allowed, the 256 ways of eight children are sampled."""
    monkeypatch.setattr(clusters, "SWAPS", swaps)
    expected = cluster_sums(differences)
    ways = [max((abs(s) for *_, s in cluster_sums(differences * np.array(way)[:, None])), default=0) for way in product((1, -1), repeat=8)]
    rows = [(f"c{i}", 400 + 100 * j, float(v)) for (i, j), v in np.ndenumerate(differences) if not np.isnan(v)]
    frame = spark.createDataFrame([*rows, ("c0", None, 1.0), (None, 400, 1.0)], "child string, time long, diff double")
    found = {r["time"]: r for r in time_clusters(frame, 100).collect()}
    assert len(found) == 12 and len(expected) >= 2
    told = {}
    for time, r in found.items():
        if r["cluster"]:
            told.setdefault(r["cluster"], []).append((time, r["cluster_sum"], r["p_value"]))
    for number, (first, last, total) in enumerate(expected, start=1):
        bins = sorted(told.pop(number))
        assert [time for time, *_ in bins] == [400 + 100 * k for k in range(first, last + 1)]
        assert bins[0][1] == pytest.approx(total)
        assert bins[0][2] == pytest.approx(np.mean([way >= abs(total) - 1e-9 for way in ways]), abs=error)
    assert not told


def test_times_with_one_child_or_equal_differences_have_no_t(spark):
    frame = spark.createDataFrame([("a", 0, 0.1), ("a", 100, 0.3), ("b", 100, 0.3), ("c", 100, 0.3)], "child string, time long, diff double")
    assert [tuple(r) for r in time_clusters(frame, 100).orderBy("time").collect()] == [
        (0, 1, 0.1, None, None, None, None), (100, 3, pytest.approx(0.3), None, None, None, None)]
    assert time_clusters(frame.limit(0), 100).count() == 0


def panel(spark, trials):
    """Samples of hand-made trials: {trial: [(time, letters)]}, T for a hit of the target, D for one of the distractor."""
    rows = [("kid", "Lakeside", trial, "Mixed", "Dog", time, "T" in hits, "D" in hits) for trial, samples in trials.items() for time, hits in samples]
    return spark.createDataFrame(rows, "study_id string, testing_location string, trial_unique string, trial_type string, target string, "
                                       "time_from_zero long, target_hit boolean, distractor_hit boolean")


def test_looks_of_hand_made_trials(spark):
    trials = {"one": [(0, "D"), (33, ""), (66, "D"), (100, "T"), (100, ""), (133, "TD"), (166, "T"), (166, "D"), (200, "T")], "two": [(0, "")]}
    found = [tuple(r) for r in successive_looks(panel(spark, trials)).orderBy("look").select("trial_unique", "look", "picture", "start_ms", "end_ms", "n_samples").collect()]
    assert found == [("one", 1, "distractor", 0, 66, 2), ("one", 2, "target", 100, 100, 1), ("one", 3, "both", 133, 166, 2), ("one", 4, "target", 200, 200, 1)]


def test_latencies_of_hand_made_trials(spark):
    trials = {"shifts": [(-50, "T"), (-20, "D"), (10, ""), (300, "T"), (400, "T")], "on target": [(-50, "D"), (0, "T"), (300, "T")],
              "both": [(0, "D"), (0, "T"), (300, "T")], "too late": [(-10, "D"), (2000, "T")], "nothing": [(-10, ""), (50, "T")]}
    latencies = shift_latencies(panel(spark, trials))
    assert {r["trial_unique"]: (r["distractor_start"], r["latency"]) for r in latencies.collect()} == {
        "shifts": (True, 300), "on target": (False, None), "both": (False, None), "too late": (True, None), "nothing": (False, None)}
    assert [tuple(r)[3:] for r in mean_latencies(latencies).collect()] == [(5, 2, 1, 300.0)]
