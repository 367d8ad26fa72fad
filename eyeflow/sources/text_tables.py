"""Delimited text tables as laboratories exchange them.

Exports come with readable header labels, in the character set of an old
spreadsheet, with line breaks inside cells and with several marks for missing
values.  Reading them gives columns with plain names, every one as text unless
a type is asked for, so that an id such as ``007`` stays as it is.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

#: An unquoted cell without text is missing, a quoted one is empty text.  The mark
#: stands for the former within the reader only; a line break and a letter that no
#: character set has make sure that no cell holds it.
_MISSING = "\n￿"

#: Character sets that Spark takes as they are.
_COMMON = {"ISO-8859-1", "US-ASCII", "UTF-8", "UTF-16", "UTF-16BE", "UTF-16LE", "UTF-32"}

#: Quotes are doubled within cells, and spaces around a cell's text are part of it.
_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def clean_names(labels: list[str], numbers: str = "f_") -> list[str]:
    """Header labels as lower-case column names.

    Anything but letters and digits becomes one underscore: ``Sub Num`` is
    ``sub_num``.  A label that is a whole number gets the prefix ``numbers`` and
    ``m`` for a minus: ``-33`` is ``f_m33``.  Labels that come out equal are told
    apart by ``_2``, ``_3`` and so on; one without letters or digits is ``column``.
    """
    names: list[str] = []
    for label in labels:
        label = label.strip().lower()
        if re.fullmatch(r"-?\d+", label):
            name = numbers + label.replace("-", "m")
        else:
            name = re.sub(r"[\W_]+", "_", label).strip("_") or "column"
        other, count = name, 1
        while other in names:
            count += 1
            other = f"{name}_{count}"
        names.append(other)
    return names


def _accept(spark: SparkSession, encoding: str) -> None:
    """Let this session read and write any character set that Java knows, if ``encoding`` needs it."""
    if encoding.upper() not in _COMMON:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def write_text_table(df: DataFrame, path: str, encoding: str = "UTF-8", labels: dict[str, str] | None = None) -> None:
    """Write a new folder of comma-separated files, each with a header line.

    ``labels`` gives columns other header labels.  Missing values are cells
    without text, empty text is ``""``; characters that the encoding lacks become ``?``.
    """
    _accept(df.sparkSession, encoding)
    labels = labels or {}
    (df.select([F.col(f"`{name}`").cast("string").alias(labels.get(name, name)) for name in df.columns])
     .write.options(**_FORMAT, encoding=encoding, nullValue="", emptyValue='""').csv(path))


def read_text_table(spark: SparkSession, path: str, encoding: str = "UTF-8", missing: tuple[str, ...] = (),
                    types: dict[str, str] | None = None) -> DataFrame:
    """Read comma-separated text files with one header, whose labels become plain names.

    Cells may hold commas, quotes and line breaks, so a file is read by one task:
    deliver large tables as many files.  Cells without text are missing, and so
    are those that hold one of the ``missing`` marks; ``""`` is empty text.
    Columns are text, but for those with a type in ``types``, by their new name;
    what such a type can't hold (``NC`` in a column of numbers) becomes missing.
    """
    _accept(spark, encoding)
    reader = spark.read.options(**_FORMAT, encoding=encoding, multiLine=True, nullValue=_MISSING, emptyValue="")
    labels = reader.option("inferSchema", False).csv(path).columns
    names = clean_names(labels)
    table = reader.schema(T.StructType([T.StructField(name, T.StringType()) for name in names])).option("enforceSchema", True).csv(path)
    types = types or {}
    cells = {name: F.when(~F.col(name).isin(*missing), F.col(name)) if missing else F.col(name) for name in names}
    return table.select([(cell.try_cast(types[name]) if name in types else cell).alias(name) for name, cell in cells.items()])
