"""Mix sources to target weights, with DataFrame functions alone.

A source that must give more than it has is first repeated whole. The rest of its target is a weighted sample
without replacement: see Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006). Since a
sample is a prefix in the order of the keys, one cut-off per source describes it, and no text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    struct,
    try_divide,
    when,
)

from fleetgauge.llm.sampling import uniform, with_exclusive_prefix_sum
from fleetgauge.operators.ordering import with_row_number
from fleetgauge.operators.skew import join_lookup
from fleetgauge.sources.scratch import materialize, release

_LEAST_QUALITY, _MOST_QUALITY = 1e-30, 1e30


def word_count(text: str = "text") -> Column:
    """The number of stretches without ASCII white space; 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def prose_quality(text: str = "text") -> Column:
    """A weight that is near 1 for prose and falls fast with the share of digits and symbols; null if empty."""
    other = regexp_count(text, lit(r"[^\p{L}\s]"))
    return F.pow(1 - try_divide(other, length(text)), 8)


def assign_round_robin_weights(
    documents: DataFrame, cycle: Sequence[float]
) -> DataFrame:
    """Give the documents' sources, in code point order with null last, the weights of `cycle` in turn."""
    sources = with_row_number(
        documents.select("source").distinct(),
        [col("source").asc_nulls_last()],
        "number",
    )
    weight = lit([float(weight) for weight in cycle])[
        ((col("number") - 1) % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Decide how much each source of the documents `(doc_id, source, size, quality)` gives. Runs jobs.

    The sources share `budget_share` times the sum of all sizes by their `weights (source, weight)`. No
    target exceeds `max_epochs` times its source's size; the excess goes to the others, again by weight.
    Whole documents are taken, so a source misses its target by at most half of one document.

    Returns a row per source for `with_copies`: `source, source_size, target, epochs, last_key, seed`.

    The null source is a source. One without a positive weight gives nothing. A null size is 0. A null or NaN
    quality is 1, and documents whose quality is not positive come last. Rows with the same id and quality
    have the same key, so they are taken or left together. An empty table gives an empty plan.
    """
    sized = documents.selectExpr(
        "doc_id", "source", "greatest(CAST(size AS BIGINT), 0) AS size", "quality"
    )
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    usable = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    weighted = join_lookup(totals, usable, ["source"]).withColumn(
        "weight", expr("coalesce(double(weight), 0)")
    )
    sources = materialize(
        weighted.withColumn("most", col("source_size") * float(max_epochs))
    )

    target = least(
        "most", col("weight") * _solve_size_per_weight(sources, budget_share)
    )
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    targets = sources.withColumns(
        {"target": target, "epochs": epochs, "seed": lit(seed)}
    )
    plan = join_lookup(targets, _find_cutoff_keys(sized, targets), ["source"])
    stored = materialize(
        plan.select("source", "source_size", "target", "epochs", "last_key", "seed")
    )
    release(sources)
    return stored


def with_copy_counts(
    documents: DataFrame, plan: DataFrame, quality: Column | str = "quality"
) -> DataFrame:
    """Tell how often the planned mix takes each document, given the quality that the plan was made with.

    Returns `document`, a struct of all the given columns, with `source_size`, `target` and `copies`.
    """
    quality = col(quality) if isinstance(quality, str) else quality
    keyed = documents.select(
        struct("*").alias("document"), "doc_id", "source", quality.alias("quality")
    )
    copies = col("epochs") + when(_sampling_key() <= col("last_key"), 1).otherwise(0)
    return join_lookup(keyed, plan, ["source"], "inner").select(
        "document", "source_size", "target", copies.alias("copies")
    )


def apply_mix(
    documents: DataFrame, plan: DataFrame, quality: Column | str = "quality"
) -> DataFrame:
    """The mix itself: each document, with all its columns, as many times as the plan takes it."""
    counted = with_copy_counts(documents, plan, quality)
    return counted.selectExpr("inline(array_repeat(document, CAST(copies AS INT)))")


def _solve_size_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Raise the target per unit of weight until the sources that are not full make up for those that are."""
    level = 0.0
    while True:
        full = col("most") <= col("weight") * level
        left = F.sum("source_size") * budget_share - F.sum(
            when(full, col("most")).otherwise(0)
        )
        higher = sources.agg(
            try_divide(left, F.sum(when(~full, col("weight"))))
        ).first()[0]
        # The margin keeps a different order of summation from passing for progress.
        if higher is None or higher <= level * (1 + 1e-14):
            return level
        level = higher


def _sampling_key() -> Column:
    """The logarithm of an exponential draw whose rate is the quality. Smaller keys are taken first."""
    quality = coalesce(nanvl(col("quality").cast("double"), lit(1.0)), lit(1.0))
    rate = least(greatest(quality, lit(_LEAST_QUALITY)), lit(_MOST_QUALITY))
    return log(-log(uniform("mix", "seed", "doc_id")) / rate)


def _find_cutoff_keys(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the key at which the running size comes nearest to what the whole epochs leave open."""
    open_targets = targets.selectExpr(
        "source", "documents", "seed", "target - epochs * source_size AS remainder"
    )
    candidates = join_lookup(
        sized, open_targets.filter("remainder > 0"), ["source"], "inner"
    )
    keys = candidates.groupBy(
        "source", "documents", "remainder", _sampling_key().alias("key")
    )
    # Whatever the qualities, the keys' density is at most 1/e, so a band holds under sqrt(documents) of them.
    banded = keys.agg(F.sum("size").alias("size")).withColumn(
        "band", expr("floor(key * sqrt(documents))")
    )
    taken = with_exclusive_prefix_sum(banded, "source", ["key"], col("size")).filter(
        "total_before + size / 2 <= remainder"
    )
    return taken.groupBy("source").agg(F.max("key").alias("last_key"))
