"""Plans of the large tables: how often rows are read and moved, whatever the tables' sizes."""

import pytest

from eyeflow.operators import gaze, ingest
from eyeflow.plans import audit, common
from eyeflow.sources.tables import load


@pytest.fixture
def no_small_tables(spark):
    """Plan as for tables that are all too large to be sent to every task by themselves."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    yield
    spark.conf.set(name, before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _after_first_table(df):
    """What happens to the rows of the first table that a plan reads."""
    plan = _plan(df)
    return plan[:plan.index("FileScan")]


def test_numbering_trials_reads_and_moves_whole_rows_once(spark, tiny, no_small_tables):
    kept = spark.createDataFrame([("S0000000",), ("S0000002",)], "study_id string")
    plan = _plan(ingest.tracker_trials(load(spark, tiny, "gaze_samples"), kept))
    assert plan.count("FileScan") == plan.count("REPARTITION_BY_COL") == 1


def test_covariates_are_added_without_moving_samples(spark, tiny, no_small_tables):
    samples = gaze.panel_samples(common.tracker_site(spark, tiny), common.coded_site(spark, tiny), common.kept_roster(spark, tiny))
    assert "Exchange" not in _after_first_table(samples)


def test_repeated_rows_meet_before_they_are_compared(spark, tiny):
    plan = _plan(audit.tracker_export_audit(spark, tiny))
    moved = plan.index("REPARTITION_BY_COL")
    assert "Aggregate" not in plan[moved:plan.index("FileScan", moved)]
