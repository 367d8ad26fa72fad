"""Readers and writers.

``load`` reads one of the study's Parquet tables from a data folder with its
declared schema; ``write_table`` writes results.  Text exports are the matter
of ``text_tables``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from eyeflow.sources.schemas import FRAME_PATTERN, SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` against its declared schema.

    The hand-coded log is read with every column as text, since its cells mix
    codes, missing tokens and repeated header labels.
    """
    path = table_path(data_dir, name)
    if name == "coded_trials":
        df = spark.read.parquet(path)
        return df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def frame_columns(df: DataFrame) -> list[str]:
    """The per-frame columns of the hand-coded log, in file order."""
    pat = re.compile(FRAME_PATTERN)
    return [c for c in df.columns if pat.match(c)]


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as Parquet."""
    df.write.mode(mode).parquet(path)


def split_by_rules(df: DataFrame, rules: dict) -> tuple[DataFrame, DataFrame]:
    """Split rows into those meeting every rule and a quarantine.

    ``rules`` maps a rule name to a boolean Column that is true for a good
    row.  Quarantined rows carry ``broken_rules``, the names of the rules they
    fail (a null test counts as failed).
    """
    failed = F.filter(
        F.array(*[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )
    tagged = df.withColumn("broken_rules", failed)
    good = tagged.filter(F.size("broken_rules") == 0).drop("broken_rules")
    bad = tagged.filter(F.size("broken_rules") > 0)
    return good, bad
