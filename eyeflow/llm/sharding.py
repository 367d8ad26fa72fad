"""A uniform random shuffle of rows into shards whose row counts differ by one at most.

How many rows of each source block go to each shard is drawn first, from the
distribution that a shuffle of all rows would give (a random matrix with fixed
row and column sums, hypergeometric in each cell).  Then every block permutes
its rows and deals them out by these counts, and every shard permutes what it
received.  No step needs all rows, or all of a shard, in one place, and shard
sizes are exact.  Everything is made of DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eyeflow.llm.numbering import number_within, row_address
from eyeflow.llm.workspace import Workspace

#: Tries of the rejection sampler; each one succeeds more often than not.
_TRIES = 60


def _let(value: Column, body) -> Column:
    """Name a value inside an expression, so that it is computed once."""
    return F.transform(F.array(value), body)[0]


def _log_factorial(n: Column) -> Column:
    gamma = F.reflect(F.lit("org.apache.commons.math3.special.Gamma"), F.lit("logGamma"), n.cast("double") + 1)
    return gamma.cast("double")


def _uniform(*key) -> Column:
    """A number in (0, 1) that depends on the key alone."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") + 0.5) / float(1 << 53)


def hypergeometric(total: Column, marked: Column, drawn: Column, *key) -> Column:
    """How many of ``drawn`` rows out of ``total`` are among the ``marked`` ones.

    Exact rejection sampling by ratio of uniforms: a candidate from a wide
    envelope is kept with the probability that its weight asks for.
    """
    def sample(p):
        low, high = F.greatest(F.lit(0), p.drawn - p.total + p.marked), F.least(p.drawn, p.marked)
        mean = p.drawn * p.marked / p.total
        spread = mean * (1 - p.marked / p.total) * (p.total - p.drawn) / F.greatest(F.lit(1), p.total - 1)
        width = 2 * math.sqrt(2 / math.e) * F.sqrt(spread + 0.5) + (3 - 2 * math.sqrt(3 / math.e))
        mode = F.floor((p.drawn + 1.0) * (p.marked + 1) / (p.total + 2.0))

        def weight(k):
            return -(_log_factorial(k) + _log_factorial(p.marked - k) + _log_factorial(p.drawn - k)
                     + _log_factorial(p.total - p.marked - p.drawn + k))

        def tried(found, turn, q):
            u, v = _uniform(F.lit(1), turn, *key), _uniform(F.lit(2), turn, *key)
            guess = F.floor(mean + 0.5 + q.width * (v - 0.5) / u)
            kept = _let(guess, lambda k: F.when((k >= low) & (k <= high), F.when(2 * F.log(u) <= weight(k) - q.top, k)))
            return F.when(found.isNotNull(), found).otherwise(kept)

        fixed = F.struct(width.alias("width"), weight(mode).alias("top"))
        random = _let(fixed, lambda q: F.aggregate(F.sequence(F.lit(1), F.lit(_TRIES)), F.lit(None).cast("bigint"),
                                                   lambda found, turn: tried(found, turn, q)))
        return F.when(low == high, low).otherwise(F.coalesce(random, mode))

    return _let(F.struct(total.alias("total"), marked.alias("marked"), drawn.alias("drawn")), sample).cast("bigint")


def communication_matrix(spark: SparkSession, blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """(block, ends): block ranks below ends[0] go to shard 0, those below ends[1] to shard 1, and so on.

    ``blocks`` has one row (block, n) for each source block.  All blocks start as
    one set that owns every place in every shard; sets are halved, and each draw
    shares a set's places out between its halves, until a set is one block.
    """
    total = F.sum("n")
    state = (blocks.agg(F.array_sort(F.collect_list(F.struct("block", "n"))).alias("members"), total.alias("total"))
             .where("total > 0")
             .select("members", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor(
                 (F.col("total") + shards - 1 - s) / shards).cast("bigint")).alias("places")))
    for level in range(math.ceil(math.log2(max(1, blocks.count())))):
        middle = F.floor((F.size("members") + 1) / 2).cast("int")
        state = state.select("places", F.slice("members", F.lit(1), middle).alias("left"), F.slice(
            "members", middle + 1, F.size("members")).alias("right"))
        size = F.aggregate("left", F.lit(0).cast("bigint"), lambda a, m: a + m["n"])

        def share(done, shard):
            place = F.element_at("places", shard)
            got = hypergeometric(done["total"], place, done["wanted"], F.lit(seed), F.lit(level), F.col("left")[0]["block"], shard)
            return _let(got, lambda k: F.struct((done["total"] - place).alias("total"), (done["wanted"] - k).alias("wanted"),
                                                F.concat(done["taken"], F.array(k)).alias("taken")))

        everything = F.aggregate("places", F.lit(0).cast("bigint"), lambda a, n: a + n)
        start = F.struct(everything.alias("total"), size.alias("wanted"), F.array().cast("array<bigint>").alias("taken"))
        state = state.withColumn("taken", F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, share)["taken"])
        rest = F.zip_with("places", "taken", lambda all_, some: all_ - some)
        state = (state.select(F.explode(F.array(F.struct(F.col("left").alias("members"), F.col("taken").alias("places")),
                                                F.struct(F.col("right").alias("members"), rest.alias("places")))).alias("half"))
                 .select("half.*").where("size(members) > 0"))
    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda s: F.aggregate(
        F.slice("places", F.lit(1), s), F.lit(0).cast("bigint"), lambda a, n: a + n))
    return state.select(F.col("members")[0]["block"].alias("block"), ends.alias("ends"))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Any assignment with row counts at most one apart is equally likely; the
    first shards get the odd rows.  What the rows hold does not matter, so null,
    repeated and tied rows are dealt like others.  Pass narrow rows: they are
    written once and sorted twice.  Columns named shard or slot are replaced.
    """
    spark = rows.sparkSession
    work, blocks = Workspace(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    carried = F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("row")
    placed = work.save(rows.select(carried, row_address(2 * seed).alias("at")).withColumn(
        "block", F.expr(f"cast(at % {blocks} as int)")), "rows")
    sizes = work.save(placed.groupBy("block").agg(F.count("*").alias("n")), "sizes")
    # One row per block, however many rows there are.
    matrix = work.save(communication_matrix(spark, sizes, shards, seed), "matrix")
    ranked = number_within(placed.withColumn("order", F.expr("xxhash64(at) & 9223372036854775807L")), "block", "order", 1, "rank")
    dealt = work.save(ranked.join(F.broadcast(matrix), "block").select(
        "row", F.size(F.filter("ends", lambda end: end <= F.col("rank"))).alias("shard"),
        F.expr(f"xxhash64(at, {seed}L) & 9223372036854775807L").alias("order")), "dealt")
    out = number_within(dealt, "shard", "order", blocks, "slot")
    kept = [F.col(f"row.`{name}`") for name in rows.columns if name.lower() not in ("shard", "slot")]
    return out.select(*kept, F.col("shard").cast("int").alias("shard"), F.col("slot").cast("bigint").alias("slot"))
