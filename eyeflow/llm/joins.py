"""Joins in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: A key with this share of all rows or more counts as frequent; so there are at most 1000 of them.
FREQUENT = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: list[str], copies: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``facts``, which holds one row for each key and its number of rows in ``copies``.

    The facts of frequent keys, 1000 rows at most whatever the size of the
    tables, go to every task; only the other keys are shuffled, and none of them
    holds more than a thousandth of the rows.  ``facts`` should be a written
    table, as it is read twice.  ``how`` is inner or left.
    """
    total = facts.agg(F.sum(copies)).first()[0] or 0
    frequent = F.col(copies) * FREQUENT >= F.lit(total)
    common = F.broadcast(facts.where(frequent))
    rest = rows.join(F.broadcast(common.select(*key)), key, "left_anti")
    return rows.join(common, key).unionByName(rest.join(facts.where(~frequent), key, how))
