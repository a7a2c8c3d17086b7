"""Mix sources to target weights with Pareto order sampling (Rosén, 1997).

A source's target is split into full epochs, each of which includes every document, and a remainder.
For the remainder, each document has an inclusion probability proportional to its importance, and the
probabilities sum to a fixed sample size k. Documents are ranked by the odds of a uniform draw divided
by their inclusion odds, and exactly the k lowest-ranked documents get one extra copy.

Ranking uses only ids and sizes, so it does not shuffle any text. The ranking is partitioned by rank range
and joins on the source are salted, so no single task has to process all of a large source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.llm.words import WORD_PATTERN
from changestream.operators.ordered import with_running_aggregates
from changestream.operators.skew import salted_lookup_join
from changestream.workspace import Steps

_ADDED_COLUMNS = ("size", "source_size", "target", "inclusion", "copies", "taken")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 3,
    size_power: float = 0.5,
    balance: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``total_share`` times the corpus word count is allocated by each ``source``'s ``weight`` in
    ``weights``. Each ``target`` is capped at ``max_epochs`` times its ``source_size``; the excess is redistributed.
    A document's importance is its ``size`` in words to the power ``size_power``: 0 samples uniformly, and the
    default favours longer documents. A fixed-size sample still varies in word count, so a source of n documents
    draws ``ceil(balance / sqrt(n))`` samples and keeps the one closest to its target. Small and large
    sources then have a similar relative error, of about ``1 / balance``.

    Adds those columns, ``inclusion`` (the probability of the extra copy) and ``taken`` (the sampled word count),
    replacing existing columns with the same names. The result depends only on the rows and ``seed``. Null is
    treated as its own source, and sources without a positive weight are not sampled. Texts that are null or
    have no words get no copies. Rows with the same id, source and size tie in rank and are sampled together.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    docs_with_size = docs.drop(*_ADDED_COLUMNS).withColumn("size", size)
    importance = F.pow("size", F.lit(size_power))
    with Steps(docs.sparkSession) as steps:
        sizes = steps.save(
            docs_with_size.select("doc_id", _source_join_key().alias("stratum"), "size")
        )
        histogram = steps.save(
            sizes.groupBy("stratum", "size")
            .count()
            .withColumn("importance", importance)
        )
        base_plans = steps.save(
            _build_sampling_plans(
                histogram,
                _compute_source_targets(histogram, weights, total_share, max_epochs),
            )
        )
        sizes_with_plan = salted_lookup_join(
            sizes, base_plans, "stratum", uses="documents", spread_by="doc_id"
        )
        cutoffs = _compute_rank_cutoffs(sizes_with_plan, importance, balance, seed)
        plans = steps.keep(steps.save(base_plans.join(cutoffs, "stratum", "left")))

    # Reuse two output column names for the join key and plan struct to avoid collisions with input columns.
    lookup = plans.select(
        F.col("stratum").alias("taken"),
        F.struct(*plans.drop("stratum").columns).alias("target"),
    )
    plan = F.col("target")
    inclusion = _inclusion_probability(plan["rate"], importance)
    is_sampled = (inclusion > 0) & (
        _pareto_rank(inclusion, plan["draw"], seed) <= plan["cutoff"]
    )
    copies = F.when(
        F.col("size") > 0,
        plan["epochs"] + F.coalesce(is_sampled.cast("long"), F.lit(0)),
    ).otherwise(0)
    new_columns = [
        F.col("size"),
        plan["source_size"],
        plan["target"],
        inclusion,
        copies,
        copies * F.col("size"),
    ]
    docs_with_key = docs_with_size.withColumn("taken", _source_join_key())
    joined = salted_lookup_join(
        docs_with_key, lookup, "taken", uses="target.documents", spread_by="doc_id"
    )
    input_columns = [
        joined["`" + name.replace("`", "``") + "`"]
        for name in docs_with_size.columns[:-1]
    ]
    return joined.select(
        *input_columns,
        *(column.alias(name) for name, column in zip(_ADDED_COLUMNS, new_columns))
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` into one row per copy, with a zero-based ``copy`` index."""
    return mixed.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by code point with nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(value) for value in pattern])[source_idx % len(pattern)]
    return docs.select("source").distinct().withColumn("weight", weight)


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _water_filling_rate(
    keys: Sequence[str], budget: Column, capacity: Column, weight: Column
) -> Column:
    """Return an expression whose maximum per key solves ``sum(min(capacity, rate * weight)) = budget``.

    Rows saturate in order of ``capacity / weight``. Each row computes the rate assuming that only the
    preceding rows are saturated; a wrong assumption can only underestimate the true rate.
    """
    asc_window = Window.partitionBy(*keys).orderBy(capacity / weight, weight)
    saturated = F.coalesce(
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    desc_window = Window.partitionBy(*keys).orderBy(
        (capacity / weight).desc(), weight.desc()
    )
    return (budget - saturated) / F.sum(weight).over(desc_window)


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``. The global windows process only one row per source."""
    sources = histogram.groupBy("stratum").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    source_weights = weights.groupBy(_source_join_key().alias("stratum")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = F.when((F.col("weight") > 0) & (F.col("source_size") > 0), F.col("weight"))
    global_window = Window.partitionBy()
    capacity = F.col("source_size") * max_epochs
    weighted = sources.join(source_weights, "stratum", "left").withColumn(
        "all_words", F.sum("source_size").over(global_window)
    )
    with_rate = weighted.withColumn(
        "rate",
        _water_filling_rate(
            [],
            F.col("all_words") * total_share,
            F.when(weight.isNotNull(), capacity),
            weight,
        ),
    )
    target = F.least(
        capacity, F.coalesce(F.max("rate").over(global_window) * weight, F.lit(0.0))
    )
    return with_rate.select("stratum", "source_size", target.alias("target"))


def _build_sampling_plans(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's full ``epochs``, ``remainder`` in words, sampling ``rate`` and ``sample_size``.

    ``histogram`` has one row per source and distinct size, so it stays small regardless of the document count.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plans = targets.withColumns(
        {"epochs": epochs, "remainder": F.col("target") - epochs * F.col("source_size")}
    )
    word_count = F.when(F.col("size") > 0, F.col("size") * F.col("count"))
    candidate_rate = _water_filling_rate(
        ["stratum"], F.col("remainder"), word_count, word_count * F.col("importance")
    )
    candidates = histogram.join(plans, "stratum").withColumn("rate", candidate_rate)
    with_rate = candidates.withColumn(
        "rate", F.max("rate").over(Window.partitionBy("stratum"))
    )
    expected_count = F.sum(
        F.col("count") * _inclusion_probability(F.col("rate"), F.col("importance"))
    )
    sample_size = F.round(expected_count).cast("long").alias("sample_size")
    return with_rate.groupBy(*plans.columns, "rate").agg(
        sample_size, F.sum("count").alias("documents")
    )


def _compute_rank_cutoffs(
    sizes: DataFrame, importance: Column, balance: int, seed: int
) -> DataFrame:
    """Return, per source, the ``draw`` whose word count is closest to the remainder, and its highest sampled rank."""
    inclusion = _inclusion_probability(F.col("rate"), importance)
    draws = F.sequence(F.lit(1), F.ceil(balance / F.sqrt("documents")))
    candidates = sizes.filter(inclusion > 0).withColumn("draw", F.explode(draws))
    rank = _pareto_rank(inclusion, F.col("draw"), seed).alias("rank")
    ranked = candidates.select(
        "stratum", "draw", "size", "sample_size", "remainder", rank
    )

    num_buckets = 8 * int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.floor(-num_buckets / (1 + F.col("rank")))
    numbered = with_running_aggregates(
        ranked, ["stratum", "draw"], ["rank"], bucket, {"place": (F.sum, F.lit(1))}
    )
    samples = numbered.filter(F.col("place") <= F.col("sample_size")).groupBy(
        "stratum", "draw", "remainder"
    )
    draw_stats = samples.agg(
        F.max("rank").alias("cutoff"), F.sum("size").alias("words")
    )
    score = F.struct(
        F.abs(F.col("words") - F.col("remainder")).alias("miss"), "draw", "cutoff"
    )
    return (
        draw_stats.groupBy("stratum")
        .agg(F.min(score).alias("best"))
        .select("stratum", "best.draw", "best.cutoff")
    )


def _inclusion_probability(rate: Column, importance: Column) -> Column:
    return F.when(F.col("size") > 0, F.least(rate * importance, F.lit(1.0))).otherwise(
        0.0
    )


def _pareto_rank(inclusion: Column, draw: Column, seed: int) -> Column:
    """Return the odds of a uniform draw divided by the inclusion odds. An inclusion probability of 1 gives rank 0."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), draw, "doc_id", "size"), 12) + 0.5
    ) / float(1 << 52)
    return F.try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion)
