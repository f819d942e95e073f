"""Mix sources to target weights using systematic sampling.

Each document's expected number of copies is ``target / source_size``. These values are summed cumulatively within
each source, one random offset is added, and a document is emitted once for each integer that its interval crosses.
Documents are sorted by size, so a source deviates from its target by less than its longest document.

Size is measured in words, and null text has size zero. A null source is treated like any other. Sources without a
positive weight or without words are not sampled. Duplicate rows are sampled separately. The result is deterministic
for a given input and seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.llm.documents import WORD_PATTERN, repeat_rows, row_key
from stockplan.operators.keyed import lookup_join
from stockplan.operators.sequence import number_rows, running_total
from stockplan.session import stage

# Sum expected counts as decimals so the result is exact regardless of partitioning.
EXPECTATION_TYPE = "decimal(20, 12)"


def round_robin_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weight_cycle`` round-robin in source code point order, nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return sources.select(
        "source",
        F.get(weights, ((F.col("place") - 1) % len(weight_cycle)).cast("int")).alias(
            "weight"
        ),
    )


def source_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column to ``(source, source_size, weight)``, allocating ``share`` times the total size.

    Targets are proportional to the weights, capped at ``max_epochs`` times the source's size. The excess is
    redistributed until no source exceeds its cap; if every source is capped, the mix is smaller than requested.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    weight = F.when(
        (F.col("weight") > 0) & ~F.isnan("weight"), F.col("weight")
    ).otherwise(0.0)
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        [next_scale] = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row in the mix, given ``weights`` as ``(source, weight)``.

    The output columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words across all copies),
    ``copies``, ``source`` and the row's ``key``.
    """
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    doc_sizes = stage(
        docs.select(row_key("source"), "source", word_count.alias("size"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    targets = source_targets(
        stage(lookup_join(source_sizes, weights, ["source"])), share, max_epochs
    )

    expected_copies = F.zeroifnull(F.try_divide("target", "source_size")).cast(
        EXPECTATION_TYPE
    )
    with_expected = lookup_join(doc_sizes, targets, ["source"]).withColumn(
        "expected", expected_copies
    )
    cumulative = running_total(
        with_expected,
        ["source", "size", F.xxhash64("key", F.lit(seed))],
        "expected",
        "through",
    )
    cumulative = lookup_join(
        cumulative,
        cumulative.groupBy("source").agg(
            F.min(F.col("through") - F.col("expected")).alias("origin")
        ),
        ["source"],
    )

    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(2**32)) / 2**32).cast(
        EXPECTATION_TYPE
    )
    interval_end = F.col("through") - F.col("origin") + offset
    copies = (F.floor(interval_end) - F.floor(interval_end - F.col("expected"))).cast(
        "long"
    )
    return cumulative.withColumn("copies", copies).selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
        "key",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the sampled rows of ``docs`` with all their columns, repeated according to ``plan_mix``."""
    copy_counts = (
        plan_mix(docs, weights, share, max_epochs, seed)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    return repeat_rows(docs, row_key("source"), copy_counts)
