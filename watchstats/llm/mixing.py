"""Mix sources to target weights: whole epochs first, then a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis (2006). Each document gets an exponentially distributed key
with its quality as the rate, and each source's documents are selected in key order until its budget
is reached. Everything uses built-in DataFrame functions, and document text is never sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.llm.frames import pack, unpack
from watchstats.plans.joins import lookup_join
from watchstats.plans.ordering import number_rows, running_totals
from watchstats.plans.staging import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NOISE_PATTERN = r"[#*$%&|<>]|!!"
MIN_QUALITY = 1e-9

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `taken` (all in words) and `copies` to each row.

    `weights` maps sources to weights, defaulting to 0. A sequence is instead assigned round-robin
    to the sources, sorted by code point with nulls last. A total of `budget` times the corpus size
    is allocated by weight. Each source is capped at `max_epochs` times its own size, and the excess
    is redistributed. Documents are never split, so a source misses its target by at most half a
    document.

    `quality` is a positive column that defaults to `symbol_quality()`; null is treated as the
    minimum. Rows without words are never sampled. Rows with the same id and text are all counted
    and are sampled together, as are rows of one source with tied keys. Empty input produces empty
    output, and existing columns with the same names as the added ones are overwritten.

    If `columns` is given, only those input columns are kept. They are staged with the row metrics,
    so the texts are read once instead of twice.
    """
    keyed_docs = _add_size_and_sampling_key(docs, quality, seed)
    if columns:
        projection = F.struct(*(F.col("doc")[name].alias(name) for name in columns))
        keyed_docs = metrics = stage(keyed_docs.withColumn("doc", projection))
    else:
        metrics = stage(keyed_docs.drop("doc"))
    mix_plan = _assign_copy_counts(keyed_docs, metrics, weights, budget, max_epochs)
    return unpack(mix_plan, "size", "source_size", "target", "taken", "copies")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each row unchanged once per planned copy."""
    keyed_docs = _add_size_and_sampling_key(docs, quality, seed)
    mix_plan = _assign_copy_counts(
        keyed_docs, stage(keyed_docs.drop("doc")), weights, budget, max_epochs
    )
    return unpack(mix_plan.select("doc", F.explode(F.array_repeat(F.lit(0), "copies"))))


def symbol_quality() -> Column:
    """Score text by noise symbol density: 1 for plain prose, 0.5 at one symbol per 100 bytes."""
    return 1 / (
        1
        + 100
        * F.regexp_count("text", F.lit(NOISE_PATTERN))
        / (F.octet_length("text") + 1)
    )


def _add_size_and_sampling_key(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    """Pack each row into a struct and add its word count and sampling key.

    `has_words` is computed separately because finding one word is much cheaper than counting all.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 1
    ) / 2.0**53
    rate = F.greatest(
        symbol_quality() if quality is None else quality, F.lit(MIN_QUALITY)
    )
    return pack(
        docs,
        source=F.col("source"),
        source_key=F.xxhash64("source"),
        size=F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "long"
        ),
        has_words=F.col("text").rlike(WORD_PATTERN),
        key=-F.log(uniform) / rate,
    )


def _assign_copy_counts(
    keyed_docs: DataFrame,
    metrics: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: int,
) -> DataFrame:
    """Compute the number of copies of each row in `keyed_docs` from their staged `metrics`."""
    sources = _with_cutoffs(
        metrics, _compute_source_targets(metrics, weights, budget, max_epochs)
    )
    copies = F.expr("if(has_words, epochs + if(key <= cutoff, 1, 0), 0)")
    docs_with_targets = lookup_join(keyed_docs, sources, "source_key")
    return docs_with_targets.withColumns(
        {"copies": copies, "taken": copies * F.col("size")}
    )


def _compute_source_targets(
    metrics: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count and the number of full epochs that fit in it."""
    sizes = metrics.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size")
    )
    sort_key = F.struct(F.isnull("source").alias("missing"), "source")
    sources, _ = number_rows(sizes.withColumn("order", sort_key), "order", "place")
    cap = F.col("source_size") * float(max_epochs)
    sources = sources.withColumns({"weight": _get_source_weight(weights), "cap": cap})
    target = F.least("cap", F.col("weight") * _solve_words_per_weight(sources, budget))
    epochs = (
        F.floor(target / F.greatest("source_size", F.lit(1)))
        .cast("int")
        .alias("epochs")
    )
    return sources.select("source_key", "source_size", target.alias("target"), epochs)


def _get_source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return F.get(F.array(*(F.lit(float(weight)) for weight in weights)), weight_index)


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find words per unit weight by water-filling until uncapped sources use the remaining budget."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * words_per_weight
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        (next_estimate,) = sources.select(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _with_cutoffs(metrics: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `cutoff`, the largest sampling key included in each source's final partial epoch.

    The running total for a large source is distributed across many tasks.
    """
    sizes_by_key = metrics.groupBy("source_key", "key").agg(F.sum("size").alias("size"))
    cumulative_sizes = running_totals(
        sizes_by_key, "source_key", ["key"], {"spent": "size"}
    )
    cutoffs = (
        lookup_join(cumulative_sizes, targets, "source_key")
        .filter("spent - size / 2 < target - epochs * source_size")
        .groupBy("source_key")
        .agg(F.max("key").alias("cutoff"))
    )
    return stage(targets.join(cutoffs, "source_key", "left"))
