"""Scalar column helpers used across the operators."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def paste(*cols, sep: str = "_") -> Column:
    """Join values into a key; a missing value prints as ``NA``."""
    return F.concat_ws(sep, *[F.coalesce(col(c).cast("string"), F.lit("NA")) for c in cols])


def part(c, sep: str, i: int) -> Column:
    """The ``i``-th (0-based) part of a delimited string, null when absent."""
    return F.get(F.split(col(c), sep), i)


def strictly_inside(x, y, left, right, top, bottom) -> Column:
    """1 when (x, y) lies strictly inside the box; edge, outside, missing point
    or missing box give 0."""
    x, y = col(x), col(y)
    inside = (x > col(left)) & (x < col(right)) & (y > col(top)) & (y < col(bottom))
    return F.when(F.coalesce(inside, F.lit(False)), 1).otherwise(0)


def whole_number(c) -> Column:
    """Text holding a whole number as an int; anything else (``NC``, ``12.5``,
    blank) is null."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_whole(c) -> Column:
    c = col(c)
    return c == F.floor(c)


def proportion_measures(y, n) -> dict:
    """Proportion ``y / n`` and its transforms; all null when ``n`` is 0.

    * ``Prop``    = y / n
    * ``Elog``    = ln((y + .5) / (n - y + .5)), the empirical logit
    * ``Weights`` = 1 / (1 / (y + .5) + 1 / (n - y + .5)), its inverse variance
    * ``ArcSin``  = asin(sqrt(Prop))
    """
    y, n = col(y).cast("double"), col(n).cast("double")
    ok = n > 0
    prop = F.when(ok, y / n)
    return {
        "Prop": prop,
        "Elog": F.when(ok, F.log((y + 0.5) / (n - y + 0.5))),
        "Weights": F.when(ok, 1.0 / (1.0 / (y + 0.5) + 1.0 / (n - y + 0.5))),
        "ArcSin": F.when(ok, F.asin(F.sqrt(prop))),
    }


def adjusted_logit(prop, eps) -> Column:
    """logit(p) with 0 replaced by ``eps`` and 1 by ``1 - eps``."""
    p = col(prop)
    e = col(eps)
    q = F.when(p == 0, e).when(p == 1, 1 - e).otherwise(p)
    return F.log(q / (1 - q))


def fixed(x, digits: int = 2) -> Column:
    """Fixed decimals after rounding half to even (``format_string`` alone
    rounds half up)."""
    return F.format_string(f"%.{digits}f", F.bround(col(x), digits))


def p_label(p, digits: int = 3, floor: float = 0.001) -> Column:
    """APA style p: ``< .001`` below the floor, else rounded without the
    leading zero (``.023``)."""
    p = col(p)
    txt = F.regexp_replace(fixed(p, digits), r"^0\.", ".")
    return F.when(p.isNull(), None).when(p < floor, F.lit("< " + f"{floor:.{digits}f}"[1:])).otherwise(txt)


def mean_sd_cell(mean, sd, digits: int = 2) -> Column:
    """``M (SD)`` report cell."""
    return F.when(col(mean).isNotNull(),
                  F.concat(fixed(mean, digits), F.lit(" ("), F.coalesce(fixed(sd, digits), F.lit("NA")), F.lit(")")))
