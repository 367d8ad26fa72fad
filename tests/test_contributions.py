"""What each factor adds to a growth-curve model that holds all the others."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from eyeflow.plans.growth import contributions

SCHEMA = "study_id string, Prop double, p1 double, p2 double, tt double, age double, score double, twin double"


@pytest.fixture(scope="module")
def data(spark):
    """Made-up children whose looking rises with age but not with the score."""
    rng = np.random.default_rng(3)
    rows = []
    for child in range(30):
        age, score, level = float(rng.integers(10, 20)), float(rng.normal()), rng.normal(0, 0.05)
        for tt in (-0.5, 0.5):
            for p1 in np.linspace(-0.5, 0.5, 6):
                value = 0.5 + 0.03 * (age - 15) + 0.1 * tt + level + rng.normal(0, 0.1)
                rows.append((f"c{child}", float(value), float(p1), float(p1 * p1 - 0.12), tt, age, score if child else None, 2 * age + 1))
    return spark.createDataFrame(rows, SCHEMA)


def test_a_factor_that_another_determines_adds_nothing(data):
    found = {r["factor"]: r for r in contributions(data, {"age": F.col("age"), "twin": F.col("twin")}).collect()}
    for row in found.values():
        assert row["effect"] is None and row["interaction"] is None and row["p_value"] is None
        assert row["chi_df"] == 0 and row["chisq"] == pytest.approx(0, abs=5e-3)


def test_without_rows_there_is_no_test(data):
    (row,) = contributions(data.filter("false"), {"age": F.col("age")}).collect()
    assert row["n_rows"] == 0 and row["n_children"] == 0
    assert row["log_lik"] is None and row["chisq"] is None and row["p_value"] is None
