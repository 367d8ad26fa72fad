"""Run numbering and row numbering split into time blocks agree with a
plain ordered scan."""

import random

from pyspark.sql import functions as F

from eyeflow.operators.sequence import number_rows, number_runs, time_block


def _brute_runs(rows):
    out = {}
    by_rec = {}
    for r in rows:
        by_rec.setdefault(r[0], []).append(r)
    for rec, rs in by_rec.items():
        rs.sort(key=lambda r: (r[1], r[2] is not None, r[2] or ""))
        run, prev, first = 0, None, True
        for r in rs:
            if first or r[2] != prev:
                run += 1
            first, prev = False, r[2]
            out[(rec, r[1], r[2])] = run
    return out


def test_number_runs_matches_scan_across_blocks(spark):
    rng = random.Random(7)
    rows = []
    for rec in ("a", "b", "c"):
        t, media = 0, "m1"
        for _ in range(300):
            t += rng.choice([16, 17])
            if rng.random() < 0.05:
                media = rng.choice(["m1", "m2", "m3", None])
            rows.append((rec, t, media))
    # A marker sharing a timestamp with a sample of the same clip.
    rows.append(("a", rows[10][1], rows[10][2]))
    df = spark.createDataFrame(rows, "rec string, t long, v string")
    got = number_runs(df, ["rec"], ["t"], "v", time_block("t", 250), out="run").collect()
    want = _brute_runs(rows)
    for r in got:
        assert r["run"] == want[(r["rec"], r["t"], r["v"])]


def test_number_rows_matches_row_number(spark):
    rows = [(u, t, i) for u in (1, 2) for i, t in enumerate(sorted(random.Random(u).sample(range(10_000), 200)))]
    df = spark.createDataFrame(rows, "u long, t long, i long")
    got = number_rows(df, ["u"], [F.col("t")], time_block("t", 700), out="rn").collect()
    assert all(r["rn"] == r["i"] for r in got)
    assert len(got) == len(rows)
