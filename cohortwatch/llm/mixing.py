"""Mixes sources to target weights using Pareto order sampling (Rosén 1997).

If a source's target is 1.4 times its size, every document is included once and the remaining 0.4
is sampled without replacement. Only DataFrame functions are used, and every random number is a
hash of the document and the seed, so results are deterministic across reruns and task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from cohortwatch.llm.corpus import (
    DOC_ID,
    N_ROWS,
    ROW,
    ROW_KEY,
    keyed_rows,
    join_one_row_per_key,
    row_key,
    store,
    store_with_size,
    text_or_empty,
)
from cohortwatch.names import SEED
from cohortwatch.operators.groups import join_on_keys, lookup_join
from cohortwatch.operators.ordered import POSITION, with_positions

SOURCE = "source"

# Adds a ``weight`` column to a table with one row per source.
WeightFunction = Callable[[DataFrame], DataFrame]

# Number of buckets for Pareto ranks. Only the cutoff bucket of each source has to be sorted.
_CELLS = 4096
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col(SOURCE).eqNullSafe(name), value) for name, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(default)))

    return add_weights


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns source weights round-robin in code-point order, null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        single_group = store(sources.withColumn("corpus", lit(0)), "mix-order")
        ranked = with_positions(single_group, ["corpus"], [SOURCE])
        index = (col(POSITION) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, get(lit(list(weights)), index).alias("weight")
        )

    return add_weights


def source_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Allocate ``volume`` times the total word count across sources by ``weight``.

    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed.
    """
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        budget = F.sum(col("source_size") * volume - when(is_capped, cap).otherwise(0))
        next_scale = sources.agg(
            try_divide(budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _join_on_source(df: DataFrame, lookup_df: DataFrame, salt_column: str) -> DataFrame:
    return lookup_join(df, store_with_size(lookup_df), [SOURCE], col(salt_column))


def _inclusion_rates(
    sizes: DataFrame, targets: DataFrame, measure: Column
) -> DataFrame:
    """Compute the sampling ``rate`` that yields each source's remainder in expectation.

    Inclusion probabilities are min(1, rate * measure). Fixing the k longest documents at
    probability 1 gives a lower bound on the rate, and the correct k gives the largest bound.
    The windows run over distinct sizes, not over documents.
    """
    by_size = (
        sizes.filter("size > 0")
        .groupBy(SOURCE, "size")
        .agg(F.sum("size").alias("words"))
    )
    window = Window.partitionBy(SOURCE)
    certain_words = F.sum("words").over(
        window.orderBy(desc("size")).rowsBetween(*_PRECEDING_ROWS)
    )
    weighted_words = F.sum(col("words") * measure).over(window.orderBy("size"))
    bound = (col("remainder") - coalesce(certain_words, lit(0))) / weighted_words
    bounds = _join_on_source(by_size, targets, "size").withColumn("bound", bound)
    return bounds.groupBy(SOURCE).agg(F.max("bound").alias("rate"))


def _pareto_rank(prob: Column, seed: int) -> Column:
    """Return the ratio of random odds to inclusion odds, mapped from (0, inf) to (0, 1).

    Documents with inclusion probability 1 get rank 0.
    """
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *ROW_KEY), 12) + 0.5) / 2.0**52
    return uniform * (1 - prob) / (uniform * (1 - prob) + (1 - uniform) * prob)


def _with_drawn_flag(ranked: DataFrame) -> DataFrame:
    """Flag as ``drawn`` each source's ranked prefix with the word count nearest its remainder."""
    ranked = ranked.withColumn("cell", floor(col("rank") * _CELLS))
    buckets = ranked.filter("inclusion > 0").groupBy(SOURCE, "remainder", "cell")
    cumulative_words = F.sum("words").over(Window.partitionBy(SOURCE).orderBy("cell"))
    cutoff_buckets = (
        buckets.agg(F.sum("size").alias("words"))
        .withColumn("before", cumulative_words - col("words"))
        .filter("before < remainder")
        .groupBy(SOURCE)
        .agg(F.max("cell").alias("last_cell"), F.max("before").alias("before"))
    )
    joined = _join_on_source(ranked, cutoff_buckets, DOC_ID)
    is_certain = col("inclusion") >= 1
    at_cutoff = (
        col("cell").eqNullSafe(col("last_cell")) & (col("inclusion") > 0) & ~is_certain
    )
    window = (
        Window.partitionBy(SOURCE)
        .orderBy("rank", *ROW_KEY)
        .rowsBetween(*_PRECEDING_ROWS)
    )
    preceding_words = col("before") + coalesce(F.sum("size").over(window), lit(0))
    reduces_error = preceding_words + col("size") / 2 < col("remainder")
    before_cutoff = is_certain | coalesce(col("cell") < col("last_cell"), lit(False))
    cutoff_rows = joined.filter(at_cutoff).withColumn("drawn", reduces_error)
    return (
        joined.filter(~at_cutoff)
        .withColumn("drawn", before_cutoff)
        .unionByName(cutoff_rows)
    )


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    volume: float = 1.0,
    max_copies: int = 2,
    length_bias: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Compute the ``copies`` of each row for a mix of ``volume`` times the corpus word count.

    Each output row has its key, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, its ``inclusion`` probability in the sample, and ``copies`` (up to ``max_copies``).

    Inclusion probability is proportional to ``size ** length_bias``, capped at 1. A bias of 1 gives
    the most stable totals, and 0 ignores length. The sample size is fixed in words, so a source
    deviates from its target by at most half of one document.

    A null source is treated as a separate source, and null or negative weights as zero. Null and
    blank texts have size 0 and are never selected. Duplicate rows count as separate documents.
    """
    size = (
        regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size")
    )
    sizes = store(
        documents.select(*row_key(), col(SOURCE).cast("string"), size), "mix-sizes"
    )
    totals = store(
        sizes.groupBy(SOURCE).agg(F.sum("size").alias("source_size")), "mix-sources"
    )
    weighted = weight_fn(totals).withColumn("weight", greatest("weight", lit(0.0)))
    full_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = source_targets(
        store(weighted, "mix-weights"), volume, max_copies
    ).withColumns(
        {
            "whole": full_copies,
            "remainder": col("target") - full_copies * col("source_size"),
        }
    )

    measure = F.pow("size", lit(length_bias))
    rates = join_on_keys(
        targets, _inclusion_rates(sizes, targets, measure), [SOURCE], "left"
    )
    has_words = col("size") > 0
    inclusion = when(has_words, least(col("rate") * measure, lit(1.0))).otherwise(0.0)
    # Documents with inclusion probability 1 sort first, in a separate bucket.
    rank = when(inclusion >= 1, -1.0).otherwise(_pareto_rank(inclusion, seed))
    ranked = _join_on_source(sizes, rates, DOC_ID).withColumns(
        {"inclusion": inclusion, "rank": rank}
    )
    copies = when(has_words, col("whole") + col("drawn").cast("int")).otherwise(0)
    return _with_drawn_flag(ranked).select(
        *ROW_KEY,
        SOURCE,
        "size",
        "source_size",
        "target",
        "inclusion",
        copies.alias("copies"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as many times as ``plan`` specifies, preserving all columns.

    ``plan`` must be the complete output of ``plan_mix`` for these documents.
    """
    keys = [*ROW_KEY, SOURCE]
    totals = plan.groupBy(*keys).agg(
        F.sum("copies").alias("copies"), count("*").alias(N_ROWS)
    )
    rows = keyed_rows(documents).withColumn(SOURCE, col(ROW)[SOURCE].cast("string"))
    selected = join_one_row_per_key(rows, totals.filter("copies > 0"), keys)
    replicated = selected.withColumn("copy", explode(sequence(lit(1), "copies")))
    return replicated.select(f"{ROW}.*")
