"""Shared intermediate tables, built lazily from a data folder."""

from __future__ import annotations

import hashlib
import uuid
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from eyeflow.config import DEFAULT, GAZE_SPEC, StudyConfig
from eyeflow.operators import gaze, ingest, roster
from eyeflow.session import result_folder
from eyeflow.sources.tables import load, write_table
from eyeflow.sources.text_tables import read_text_table

# Result tables of this application by folder, name and study settings; each is
# written once and read by every later step.
_WRITTEN: dict = {}


def shared(spark: SparkSession, d: str, name: str, build, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The table ``name`` of a data folder under the settings ``cfg``, written as Parquet when first asked for."""
    key = (spark.sparkContext.applicationId, d.rstrip("/"), cfg, name)
    if key not in _WRITTEN:
        df = build()
        run = hashlib.sha256(repr(key[:3]).encode()).hexdigest()[:16]
        path = f"{result_folder(spark)}/tables-{run}/{name}"
        write_table(df, path)
        _WRITTEN[key] = path, df.schema
    path, schema = _WRITTEN[key]
    return spark.read.schema(schema).parquet(path)


def table_path(spark: SparkSession, d: str, name: str, cfg: StudyConfig = DEFAULT) -> str:
    """Where this application wrote a table."""
    return _WRITTEN[spark.sparkContext.applicationId, d.rstrip("/"), cfg, name][0]


def result_table(job):
    """Let a job of (spark, data folder) write its result as a table of its own name and return that."""
    @wraps(job)
    def run(spark: SparkSession, d: str) -> DataFrame:
        return shared(spark, d, job.__name__, lambda: job(spark, d))
    return run


def tracker_site(spark: SparkSession, d: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cleaned tracker samples (written once)."""
    return shared(spark, d, "tracker_site", lambda: build_tracker_site(spark, d, cfg), cfg)


def coded_site(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned hand-coded samples (written once)."""
    return shared(spark, d, "coded_site", lambda: build_coded_site(spark, d))


def build_tracker_site(spark: SparkSession, d: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return ingest.load_tracker_site(load(spark, d, "gaze_samples"), load(spark, d, "tracker_roster"),
                                    load(spark, d, "object_pairs"), load(spark, d, "aoi_boxes"), cfg)


def build_coded_site(spark: SparkSession, d: str) -> DataFrame:
    return ingest.load_coded_site(load(spark, d, "coded_trials"), load(spark, d, "keeper_list"),
                                  load(spark, d, "trial_orders"))


def coded_site_from_text(spark: SparkSession, exports: str, encoding: str = "windows-1252") -> DataFrame:
    """Cleaned hand-coded samples from the laboratory's text exports, written as a table.

    ``exports`` holds the folders coded_trials, keeper_list and trial_orders with
    comma-separated files under their original header labels.
    """
    coded, keepers = (read_text_table(spark, f"{exports}/{name}", encoding) for name in ("coded_trials", "keeper_list"))
    orders = read_text_table(spark, f"{exports}/trial_orders", encoding, types={"trial_number": "int"})
    samples = ingest.load_coded_site(coded, keepers, orders)
    path = f"{result_folder(spark)}/coded-site-{uuid.uuid4().hex}"
    write_table(samples, path)
    return spark.read.schema(samples.schema).parquet(path)


def kept_roster(spark: SparkSession, d: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return roster.combined_roster(load(spark, d, "tracker_roster"), load(spark, d, "coded_roster"),
                                  load(spark, d, "keeper_list"), load(spark, d, "comprehension"), cfg)


def panel(spark: SparkSession, d: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return gaze.gaze_panel(tracker_site(spark, d, cfg), coded_site(spark, d), kept_roster(spark, d, cfg), cfg)


class Looking:
    """The looking-time chain over one data folder: window, trial screening,
    usable trials, clean panel and trial proportions."""

    def __init__(self, spark: SparkSession, d: str, cfg: StudyConfig = DEFAULT):
        self.spark, self.d, self.cfg, self.spec = spark, d, cfg, GAZE_SPEC
        self.panel = panel(spark, d, cfg)
        self.window = shared(spark, d, "window", lambda: gaze.in_window(
            self.panel, self.spec, cfg.window_start_ms, cfg.window_end_ms), cfg)
        self.trials = shared(spark, d, "trials", lambda: gaze.trial_loss(self.window, self.spec, cfg.max_trackloss), cfg)
        self.counts = gaze.usable_counts(self.trials, self.spec, cfg.conditions, cfg.min_trials)
        self.clean = shared(spark, d, "clean", lambda: gaze.clean_panel(self.window, self.trials, self.counts,
                                                                        self.spec), cfg)

    def proportions(self) -> DataFrame:
        return gaze.trial_proportions(self.clean, self.spec)

    def means(self) -> DataFrame:
        return gaze.participant_means(self.proportions(), self.spec)

    def bins(self) -> DataFrame:
        return gaze.time_bins(self.clean, self.spec, self.cfg.bin_ms)

    def analysed_children(self) -> DataFrame:
        """Kept-roster rows of children kept by the usable-trial screen."""
        ids = self.counts.select("study_id").distinct()
        return kept_roster(self.spark, self.d, self.cfg).join(ids, "study_id", "left_semi")
