"""Mix data sources to target weights using Pareto order sampling (Rosen, 1997).

Each source is first replicated in full as many times as fits in its target. The remainder is sampled
without replacement, with inclusion probabilities proportional to a priority. Documents are ranked by
their random odds divided by their inclusion odds, and the lowest ranks are selected. The sample size is
measured in words: the sample is the prefix of that ranking whose word count is closest to the target.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.corpus import settle
from touchline.llm.salting import join_salted
from touchline.operators.ordered import number_rows_in_slices

BUDGET_SHARE = 1.5
MAX_COPIES = 2
_PRIORITY_LEVELS_PER_DOUBLING = 1024


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    numbered = number_rows_in_slices(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")], "place"
    )
    return numbered.select(
        "source", F.lit(list(cycle))[(F.col("place") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_SHARE,
    max_copies: int = MAX_COPIES,
    priority: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return each row as a ``document`` struct with its ``size`` in words, ``source_size``, ``target`` and ``copies``.

    A budget of ``budget_share`` times the total word count is split across sources by ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to
    the other sources by weight. The sampled word count is within half a document of the target. Inclusion
    probabilities are proportional to ``priority``, which defaults to the size; pass a constant for uniform
    sampling. Documents with a null or zero priority are sampled last. A negative or non-finite priority raises
    an error.

    Null text has size 0, and long text is not truncated. A null source is treated as its own source, and a source
    without a weight gets no copies. The random draw depends only on the seed, ID and size, so results are
    deterministic and duplicate rows are sampled together as one larger document. Rows with a null ID are hashed
    on their text instead.
    """
    sized_docs = docs.select(
        F.struct("*").alias("document"),
        F.struct("source").alias("source"),
        F.xxhash64(
            "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), F.lit(seed)
        ).alias("lot"),
        word_count(F.col("text")).alias("size"),
        (F.lit(None) if priority is None else F.zeroifnull(priority))
        .cast("double")
        .alias("priority"),
    )
    value = F.coalesce("priority", "size")
    error = F.raise_error("A priority must be finite and not negative.")
    sized_docs = sized_docs.withColumn(
        "priority", F.when((value >= 0) & (value < math.inf), value).otherwise(error)
    )
    doc_sizes = settle(sized_docs.drop("document"))
    sources = _with_inclusion_scale(
        _compute_source_targets(doc_sizes, weights, budget_share, max_copies), doc_sizes
    )
    join_on_source = partial(
        join_salted, key="source", size="n_documents", spread_by=["lot"]
    )
    sources = settle(
        sources.join(
            _compute_rank_cutoffs(join_on_source(doc_sizes, sources)), "source", "left"
        )
    )
    is_sampled = F.coalesce(_pareto_rank() <= F.col("cutoff"), F.lit(False))
    copies = F.col("certain_copies") + is_sampled.cast("long")
    return join_on_source(sized_docs, sources).select(
        "document", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a mix plan into document rows, repeating each document ``copies`` times."""
    return plan.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    # Sum the weights as decimals so the result does not depend on row order.
    weight = F.greatest(F.sum(F.col("weight").cast("decimal(24,12)")), F.lit(0))
    source_weights = weights.groupBy(F.struct("source").alias("source")).agg(
        weight.alias("weight")
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    sources = settle(
        sources.join(source_weights, "source", "left").withColumn(
            "weight", F.zeroifnull("weight")
        )
    )

    cap = max_copies * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                new_rate := (budget_share * total_words - capped_words)
                / float(uncapped_weight)
            )
            <= words_per_weight
        ):
            break
        words_per_weight = new_rate

    target = F.least(F.col("weight") * words_per_weight, cap.cast("double"))
    full_copies = F.zeroifnull(F.floor(F.try_divide(target, "source_size")))
    return sources.withColumns(
        {
            "target": target,
            "certain_copies": full_copies,
            "remainder": target - full_copies * F.col("source_size"),
        }
    )


def _with_inclusion_scale(sources: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add the ``scale`` at which sampling with probability min(1, scale * priority) yields the remainder on average.

    Assuming that the highest priorities have probability 1 gives a lower bound on the scale, and the largest such
    bound is exact. Priorities are aggregated into buckets 0.07% wide, which keeps the row count per source small
    regardless of their cardinality. The scale is underestimated only when part of a bucket reaches probability 1,
    and then by less than the bucket width.
    """
    bucket = F.pow(
        2,
        F.floor(F.log2("priority") * _PRIORITY_LEVELS_PER_DOUBLING)
        / _PRIORITY_LEVELS_PER_DOUBLING,
    )
    # Sum as decimals so the result does not depend on row order.
    normalized_sum = F.sum(
        F.col("size") * (F.col("priority") / F.col("level")).cast("decimal(14,12)")
    )
    bucket_totals = (
        doc_sizes.filter(F.col("priority") > 0)
        .withColumn("level", bucket)
        .groupBy("source", "level")
        .agg(
            F.sum("size").alias("words"),
            (normalized_sum * F.col("level")).alias("weighted"),
        )
    )
    desc_window = Window.partitionBy("source").orderBy(F.desc("level"))
    asc_window = Window.partitionBy("source").orderBy("level")
    guaranteed_words = F.sum("words").over(desc_window) - F.col("words")
    lower_bound = F.try_divide(
        F.col("remainder") - guaranteed_words, F.sum("weighted").over(asc_window)
    )
    bounds = bucket_totals.join(sources, "source").select(
        "source", lower_bound.alias("bound")
    )
    return settle(
        sources.join(
            bounds.groupBy("source").agg(F.max("bound").alias("scale")),
            "source",
            "left",
        )
    )


def _pareto_rank() -> Column:
    """Return the Pareto rank q / (1 + q) in [0, 1], where q is the random odds divided by the inclusion odds.

    Rows with inclusion probability 1 rank below that range, and rows with probability 0 rank above it.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("lot", "size"), 12) + 0.5) / 2.0**52
    probability = F.col("scale") * F.col("priority")
    numerator = uniform * (1 - probability)
    rank = numerator / (numerator + (1 - uniform) * probability)
    return (
        F.when(probability >= 1, uniform - 1)
        .when(probability > 0, rank)
        .otherwise(uniform + 1)
    )


def _compute_rank_cutoffs(df: DataFrame) -> DataFrame:
    """Compute the highest sampled rank per source without sorting a whole source in a single task.

    The word counts of n documents are aggregated into about sqrt(n) rank bins. Only the bin where the
    cumulative sum reaches the remainder is sorted.
    """
    n_bins = F.ceil(F.sqrt("n_documents"))
    ranked = settle(
        df.filter(F.col("remainder") > 0)
        .withColumn("rank", _pareto_rank())
        .select(
            "source",
            "size",
            "remainder",
            "rank",
            F.floor(F.col("rank") * n_bins).alias("bin"),
        )
    )
    bin_window = Window.partitionBy("source").orderBy("bin")
    cutoff_bins = (
        ranked.groupBy("source", "remainder", "bin")
        .agg(F.sum("size").alias("words"), F.max("rank").alias("last_rank"))
        .withColumn(
            "missing",
            F.col("remainder") - (F.sum("words").over(bin_window) - F.col("words")),
        )
        .withColumn("rank_before", F.lag("last_rank").over(bin_window))
        .filter((F.col("missing") > 0) & (F.col("missing") <= F.col("words")))
        .select("source", "bin", "missing", "rank_before")
    )
    midpoint = (
        F.sum("words").over(Window.partitionBy("source").orderBy("rank"))
        - F.col("words") / 2
    )
    return (
        ranked.join(settle(cutoff_bins), ["source", "bin"])
        .groupBy("source", "missing", "rank_before", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "taken",
            F.when(midpoint <= F.col("missing"), F.col("rank")).otherwise(
                F.col("rank_before")
            ),
        )
        .groupBy("source")
        .agg(F.max("taken").alias("cutoff"))
    )
