"""Mixing sources to target weights by repeating documents.

The words of every source are summed, each source's target follows from its
weight, and target over size is its repetition rate. A document is taken
floor(rate) times, and once more with a probability equal to the fraction, drawn
from a hash of its id: a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.scratch import written

# Seeds of the draw. Each source uses the one whose words come nearest to its target.
SEEDS = 32


def word_count(text: Column) -> Column:
    """Words between ASCII white space in a whole text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_rate: float) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` of every source.

    ``sizes`` has one row per source. Sources in code-point order, null last,
    weigh ``weights`` in turn and share ``total_share`` times all words. No target
    exceeds ``most_rate`` times the source's size: the excess is shared anew by
    weight among the others until none is above.
    """
    ranked = sizes.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighed = ranked.withColumn("weight", F.get(cycle, F.col("number") % len(weights)))
    # Take the sources in order of the words per weight at which they are full. The words left for
    # a source and all later ones, per weight, rise as long as sources before are full, then fall.
    weighed = weighed.withColumns({"limit": F.col("source_size") * F.lit(float(most_rate)),
                                   "full_at": F.col("source_size") * F.lit(float(most_rate)) / F.col("weight")})
    by_level = Window.orderBy("full_at", "number")
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = weighed.withColumn("level", (F.sum("source_size").over(every) * F.lit(float(total_share))
                                          - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                                / F.sum("weight").over(onward))
    target = F.least(F.max("level").over(every) * F.col("weight"), F.col("limit"))
    return (shared.select("source", "source_size", target.alias("target"))
            .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                        .otherwise(F.lit(1.0))))


def _draw(seed: Column) -> Column:
    """A number from 0 to 1 for a document, always the same for one id and seed."""
    return F.pmod(F.xxhash64("own.doc_id", seed), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words; whole texts are read here and nowhere else."""
    return written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")


def _with_copies(docs: DataFrame, slim: DataFrame, weights: Sequence[float], total_share: float, most_rate: float) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, which follow from the sizes ``slim`` of all documents."""
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Written, the targets have a known size: Spark broadcasts them if they are small.
    targets = written(source_targets(sizes, weights, total_share, most_rate), "source-targets")
    same = F.col("own.source").eqNullSafe(F.col("of.source"))
    rate = F.col("of.rate")
    share = rate - F.floor(rate)
    extra = [F.sum(F.when(_draw(F.lit(i)) < share, F.col("size")).otherwise(0)).alias(f"extra_{i}")
             for i in range(SEEDS)]
    drawn = (slim.alias("own").join(targets.alias("of"), same)
             .groupBy("of.source", "source_size", "target", "rate").agg(*extra))
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"extra_{i}") - wanted).alias("off"), F.lit(i).alias("seed"))
                                    for i in range(SEEDS))))
    chosen = written(drawn.select("source", "source_size", "target", "rate", nearest["seed"].alias("seed")),
                     "source-seeds")
    copies = F.floor(rate) + (_draw(F.col("of.seed")) < share).cast("int")
    return (docs.alias("own").join(chosen.alias("of"), same)
            .select("own.*", "of.source_size", "of.target", copies.cast("long").alias("copies")))


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
          most_rate: float = 2.0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often to take every document.

    Reads ``doc_id``, ``text`` and ``source``; further columns of ``docs`` are
    kept unless they have one of the new names. Texts without words are taken at
    their source's rate like any other. Rows that share an id share their luck.
    """
    return _with_copies(docs.drop("source_size", "target", "copies"), _sizes(docs), weights, total_share, most_rate)


def mixed_sizes(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
                most_rate: float = 2.0) -> DataFrame:
    """The same for ``doc_id``, ``source`` and ``size`` (in words) alone, which reads the texts once."""
    slim = _sizes(docs)
    return _with_copies(slim, slim, weights, total_share, most_rate)
