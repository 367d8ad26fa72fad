"""Queries on the small test tables: cross-engine checks against DuckDB and
the published stand-in figures."""

import duckdb
import pytest

from eyeflow.plans import audit, looking, standins

SQL_CASES = [
    (audit.aoi_rectangle_check, audit.AOI_RECTANGLE_CHECK_SQL),
    (audit.canonical_aois, audit.CANONICAL_AOIS_SQL),
    (audit.tracker_export_audit, audit.TRACKER_EXPORT_AUDIT_SQL),
    (audit.design_table_check, audit.DESIGN_TABLE_CHECK_SQL),
    (audit.onset_summary, audit.ONSET_SUMMARY_SQL),
    (looking.exclusion_tally, looking.EXCLUSION_TALLY_SQL),
]

TABLES = ("gaze_samples", "coded_trials", "tracker_roster", "coded_roster", "keeper_list", "comprehension",
          "aoi_boxes", "object_pairs", "word_onsets", "trial_orders")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, query, sql, folder):
    d = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    got = _rows(query(spark, d).collect())
    assert got == want


def test_events_stand_in_matches_published_figures(spark, data_root):
    rows = {r["trial_type"]: r for r in standins.events_target_looking(spark, f"{data_root}/sf0.001").collect()}
    assert rows["Mixed"]["n"] == 12 and abs(rows["Mixed"]["mean"] - 0.736921) < 1e-6
    assert abs(rows["Mixed"]["t"] - 8.553300) < 1e-6
    assert abs(rows["Single"]["t"] - 3.829533) < 1e-6


def test_pipeline_runs_on_odd_rows(spark, data_root):
    d = f"{data_root}/odd"
    t = looking.target_looking_ttests(spark, d).collect()
    assert {r["trial_type"] for r in t} <= {"Single", "Mixed"}
    panel = looking.gaze_panel(spark, d)
    assert panel.filter("lost AND (target_hit OR distractor_hit)").count() == 0
