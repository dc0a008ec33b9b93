"""Weighted source mixing by upsampling and downsampling documents. No Python runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import word_count
from tripmill.operators.windows import with_running_totals
from tripmill.scratch import stage

MAX_REPEATS = 3
SEEDS = range(48)
_DRAW_BITS = 53

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightingStrategy = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightingStrategy:
    """Return a strategy that looks up weights by source name. Unlisted and null sources get ``default``."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(
                F.lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            )
        )
        weight = F.try_element_at(
            weight_map.cast("map<string,double>"), F.col("source")
        )
        return sources_df.withColumn(
            "weight", F.coalesce(weight, F.lit(float(default)))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightingStrategy:
    """Return a strategy that assigns weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_running_totals(
            sources_df, [], [F.asc_nulls_last("source")], {"place": F.lit(1)}
        )
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked_df.select(
            *sources_df.columns,
            F.get(F.lit(list(map(float, weights))), index).alias("weight"),
        )

    return add_weights


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and word count (``size``), materialized to avoid recounting."""
    return stage(docs.select("doc_id", "source", word_count("text").alias("size")))


def source_rates(
    sizes_df: DataFrame,
    weighting: WeightingStrategy,
    share: float = 1.0,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Compute ``source_size``, ``target`` and sampling ``rate`` per ``source`` from ``(source, size)`` rows.

    A budget of ``share`` times the total size is allocated by weight. Each target is capped at ``max_repeats``
    times its source's size, and the excess is redistributed until none remains or all sources are capped.
    Null is treated as a regular source. A source with no words or zero weight gets a rate of 0.
    """
    totals_df = stage(
        sizes_df.groupBy("source").agg(
            F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
        )
    )
    sources_df = stage(weighting(totals_df))
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_repeats)

    # Water-filling converges: words per unit of weight never decrease, and each iteration caps more sources.
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum(size) * float(share) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        num_capped, level = sources_df.agg(
            F.count_if(is_capped),
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
        ).first()
        if num_capped == prev_num_capped or level is None:
            break
        words_per_weight = max(words_per_weight, level)
        prev_num_capped = num_capped

    target = F.least(cap, weight * words_per_weight)
    rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    return sources_df.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_best_seeds(
    rates_df: DataFrame, sizes_df: DataFrame, seeds: Sequence[int] = SEEDS
) -> DataFrame:
    """Add the ``seed`` that brings each source's sampled word count closest to its target.

    With a single seed, a few long documents can push a source far from its target. All ``seeds`` are evaluated
    in one pass over the ``(doc_id, source, size)`` rows, and taking the best of ``n`` reduces the error by
    roughly a factor of ``n``. Ties go to the lowest seed. Seed selection biases the inclusion probability of
    documents that dominate their source, so pass a single seed if draws must be strictly independent.
    """
    totals = F.array(
        *(F.sum(F.col("size") * _draw_extra_copy(F.lit(seed))) for seed in seeds)
    )
    seed_totals_df = (
        _join_rates(sizes_df, rates_df)
        .groupBy(*rates_df.columns)
        .agg(totals.alias("totals"))
    )
    expected = F.col("source_size") * (F.col("rate") % 1)
    errors = F.zip_with(
        "totals",
        F.lit(list(seeds)),
        lambda total, seed: F.struct(
            F.abs(total - expected).alias("miss"), seed.alias("seed")
        ),
    )
    return stage(
        seed_totals_df.select(
            *rates_df.columns, F.array_min(errors)["seed"].alias("seed")
        )
    )


def resample_at_rates(docs: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Resample each row at its source's ``rate``: ``floor(rate)`` copies, plus one with probability ``rate % 1``.

    Sampling hashes ``doc_id`` with the source's ``seed``, so it is deterministic across reruns and task retries.
    """
    joined_df = _join_rates(
        docs.select("doc_id", "source", F.struct("*").alias("row")), rates_df
    )
    num_copies = F.floor("rate").cast("int") + _draw_extra_copy(F.col("seed"))
    return joined_df.select(
        "row", F.explode(F.array_repeat(F.lit(True), num_copies))
    ).select("row.*")


def mix_sources(
    docs: DataFrame,
    weighting: WeightingStrategy,
    share: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seeds: Sequence[int] = SEEDS,
) -> DataFrame:
    """Resample documents so that each ``source`` contributes words in proportion to its weight.

    All input columns are preserved, regardless of name. Null and empty texts count as zero words but are
    still sampled. Duplicate rows are counted separately. Within a source, rows with the same id (including
    null) share a sampling decision. Empty input returns an empty DataFrame. Different ``seeds`` produce a
    different sample with the same targets.
    """
    sizes_df = document_sizes(docs)
    return resample_at_rates(
        docs,
        with_best_seeds(
            source_rates(sizes_df, weighting, share, max_repeats), sizes_df, seeds
        ),
    )


def _join_rates(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    return df.join(
        rates_df.withColumnRenamed("source", "rated"),
        F.col("source").eqNullSafe(F.col("rated")),
    )


def _draw_extra_copy(seed: Column) -> Column:
    draw = F.shiftrightunsigned(
        F.xxhash64(seed.cast("long"), "doc_id"), 64 - _DRAW_BITS
    ) / float(1 << _DRAW_BITS)
    return (draw < F.col("rate") % 1).cast("int")
