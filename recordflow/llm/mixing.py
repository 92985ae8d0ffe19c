"""Mix sources by temperature and realise the mixture as an order of documents.

The weight of a source is its share of all tokens raised to an exponent, divided by
the sum over sources.  Exponent 1 keeps the natural shares and 0 makes all equal.
The exponent is found by bisection on the table of source totals: the largest one
that reaches a wanted entropy, or a larger one if some source would otherwise be
repeated too often.

A token budget then gives every source a quota.  A source passes through its
documents as often as whole passes fit, and a last pass stops at the quota.  Every pass
has its own order: the documents lie in blocks by a hash, the blocks are permuted, and
so are the documents inside a block.  A quota is cut by adding up blocks and then one
block's documents, so no source is ever sorted as a whole.

Everything is DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import run_dir

BLOCK_TOKENS = 1 << 20
HALVINGS = 5  # bisection steps settled by one pass over the source totals


def estimated_tokens(text: Column) -> Column:
    """A quarter of the text's bytes, at least one."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce(text.cast("string"), F.lit(""))) / 4)).cast("long")


def _bisect(totals: DataFrame, measure: Column, wanted: float, above: bool) -> float:
    """Exponent from 0 to 1 at which ``measure`` of the mixture crosses ``wanted``.

    ``measure`` falls as the exponent grows.  Returns the last exponent at or above
    ``wanted`` if ``above``, else the first at or below it.  One job compares
    2 ** HALVINGS - 1 points, which settles that many halvings at once.
    """
    low, high, parts = 0.0, 1.0, 2**HALVINGS
    for _ in range(4):
        points = [low + (high - low) * k / parts for k in range(parts + 1)]
        rows = (totals.withColumn("a", F.explode(F.array(*map(F.lit, points)))).groupBy("a").agg(measure.alias("value"))
                .collect())
        value = {row.a: row.value for row in rows}
        reached = [p for p in points if value[p] >= wanted - 1e-12]
        at = points.index(reached[-1]) if reached else 0
        if not reached or at == parts:
            return points[at]
        low, high = points[at], points[at + 1]
    return low if above else high


def source_weights(totals: DataFrame, entropy: float | None = None, repetition: float | None = None) -> DataFrame:
    """Add ``exponent`` and ``weight`` (they add up to 1) to source totals.

    ``totals`` has one row per source with ``share``, its part of all tokens.
    ``entropy`` is wanted as a share (0 to 1) of that of equal weights.  ``repetition``
    limits how often the most repeated source is used for each use of the least
    repeated one; it goes first where both cannot hold.
    """
    power = F.pow("share", "a")
    count = totals.count()
    exponent = 1.0
    if entropy is not None and count > 1:
        spread = F.log(F.sum(power)) - F.sum(power * F.log(power)) / F.sum(power)
        exponent = _bisect(totals, spread, entropy * math.log(count), above=True)
    if repetition is not None and count > 1:
        uses = F.max(F.pow("share", F.col("a") - 1)) / F.min(F.pow("share", F.col("a") - 1))
        exponent = max(exponent if entropy is not None else 0.0, _bisect(totals, uses, max(repetition, 1.0), above=False))
    whole = totals.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    return totals.withColumn("exponent", F.lit(exponent)).withColumn("weight", F.pow("share", F.lit(exponent)) / whole)


def _turn(mix_pass: Column, seed: int) -> Column:
    """Place of ``block`` in the block permutation of one pass.

    The number of blocks is a power of two, so an odd factor permutes them.
    """
    drawn = F.xxhash64("of", mix_pass.cast("long"), F.lit(seed))
    factor, shift = F.pmod(drawn, F.lit(1 << 20)) * 2 + 1, F.pmod(F.shiftright(drawn, 20), F.lit(1 << 20))
    return F.pmod(F.col("block") * factor + shift, F.col("blocks"))


def _within(mix_pass: Column) -> Column:
    """Place of a document in its block in one pass, from 0 to 1."""
    return F.pmod(F.xxhash64("place", mix_pass.cast("long")), F.lit(1 << 30)) / (1 << 30)


def mix_sources(docs: DataFrame, source: str = "source", entropy: float | None = 0.95, repetition: float | None = 4.0,
                budget: int | None = None, tokens: Column | None = None, seed: int = 0) -> DataFrame:
    """Repeat or cut sources so that their tokens follow the mixture.

    Returns the columns of ``docs``, one row for each use of a document, with
    ``mix_pass`` (from 0) and ``mix_order`` (0 to 1): sorted by it, every stretch of the
    result holds the sources in about their weights.  Columns of these names are
    replaced.  ``tokens`` is the size of a document, estimated from ``text`` if not
    given; nulls and sizes below 1 count as 1.  Without ``budget`` every document is
    used at least once: the source with the smallest factor makes one pass.  With it, a
    source ends with the last document that its quota holds in full.  A null source is a
    source.  Repeated rows are separate documents.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "mixing")
    columns = [f"`{c}`" for c in docs.columns if c.lower() not in ("mix_pass", "mix_order")]
    size = F.greatest(F.lit(1), F.coalesce(tokens if tokens is not None else estimated_tokens(F.col("text")), F.lit(1))).cast("long")
    place = F.xxhash64(F.lit(seed), *([c for c in columns if c in ("`doc_id`", "`text`")] or [F.struct(*columns)]))
    rows = docs.select(F.struct(*columns).alias("doc"), F.col(f"`{source}`").cast("string").alias("source"), size.alias("tokens"), place.alias("place"))

    (rows.groupBy("source").agg(F.sum("tokens").alias("total")).write.parquet(f"{folder}/totals"))
    totals = spark.read.parquet(f"{folder}/totals")
    every = totals.agg(F.sum("total")).first()[0]
    if not every:
        return docs.select(*columns).withColumn("mix_pass", F.lit(0).cast("long")).withColumn("mix_order", F.lit(0.0))
    weights = source_weights(totals.withColumn("share", F.col("total") / every), entropy, repetition)
    least = budget if budget is not None else weights.agg(F.max(F.col("total") / F.col("weight"))).first()[0]
    quota = F.floor(F.col("weight") * F.lit(float(least)) + 1e-6)
    if budget is None:  # rounding must not take a source's last document
        quota = F.greatest(quota, F.col("total"))
    quotas = (weights.withColumn("quota", quota)
              .select("source", "total", "quota", F.floor(F.col("quota") / F.col("total")).alias("passes"),
                      F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.lit(1), F.col("total") / BLOCK_TOKENS)))).cast("long").alias("blocks"))
              .withColumn("rest", F.col("quota") - F.col("passes") * F.col("total")))
    quotas.write.parquet(f"{folder}/quotas")
    quotas = spark.read.parquet(f"{folder}/quotas").withColumnRenamed("source", "of")

    dealt = (rows.join(quotas, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("block", F.pmod("place", "blocks")))

    # the last pass takes whole blocks in its order while the rest lasts, then part of one
    turn = Window.partitionBy("of").orderBy(_turn(F.col("passes"), seed))
    (dealt.groupBy("of", "block").agg(F.sum("tokens").alias("held"), *[F.first(c).alias(c) for c in ("rest", "passes", "blocks")])
     .withColumn("before", F.sum("held").over(turn) - F.col("held"))
     .where("before < rest").select("of", "block", (F.col("rest") - F.col("before")).alias("room"), "held")
     .write.parquet(f"{folder}/last"))
    last = spark.read.parquet(f"{folder}/last").withColumnRenamed("of", "last_of").withColumnRenamed("block", "last_block")
    dealt = dealt.join(last, F.col("of").eqNullSafe(F.col("last_of")) & (F.col("block") == F.col("last_block")), "left")

    inside = Window.partitionBy("of", "block").orderBy(_within(F.col("passes")), "place", "tokens")
    whole = dealt.where("room is null or held <= room").withColumn("more", F.col("room").isNotNull())
    partly = dealt.where("held > room").withColumn("more", F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0)) <= F.col("room"))
    used = whole.unionByName(partly).withColumn("uses", F.col("passes") + F.col("more").cast("long")).where("uses > 0")

    mix_pass = F.col("mix_pass")
    order = (mix_pass + (_turn(mix_pass, seed) + _within(mix_pass)) / F.col("blocks")) * F.col("total") / F.col("quota")
    return (used.withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("uses") - 1)))
            .select("doc.*", "mix_pass", F.least(order, F.lit(1.0)).alias("mix_order")))
