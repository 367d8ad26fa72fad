"""Declared schemas, readers and writers for the study's tables."""

from eyeflow.sources.schemas import SCHEMAS, FRAME_PATTERN
from eyeflow.sources.tables import (
    load, write_table, frame_columns, split_by_rules,
)
