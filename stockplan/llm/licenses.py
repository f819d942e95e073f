"""Detect licences using the Dice coefficient over word bigrams, with Spark built-in functions only.

A licence may be a whole document, a header, one line or part of a line. Every line, every paragraph and the full
text are therefore compared with the templates, as is every run of consecutive sentences and lines whose size is
compatible with a template. Case, punctuation, URLs and copyright statements are ignored.

For sets of ``a`` and ``b`` bigrams, the coefficient is at most ``2 * min(a, b) / (a + b)``. This upper bound prunes
passages that cannot match any template before their bigrams are exploded, and incompatible templates during the
join. It also prefilters texts that share too few bigrams with every template for any of their passages to match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan.llm.documents import row_key, shuffle_partitions
from stockplan.llm.license_templates import standard_templates
from stockplan.session import stage

MIN_DICE = 0.8
# Template bigrams are broadcast, so total template size is capped. The full SPDX list fits within this limit.
MAX_TEMPLATE_CHARS = 8_000_000

# A line without letters or digits, such as an empty comment line, ends a paragraph.
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
SENTENCE_BREAK = r"""[.!?]["'”’)\]]*+\s|\n"""
# URLs, and copyright statements up to the end of their sentence.
IGNORED = r"https?://\S+|(?:copyright(?: \(c\)| ©)?|©) ?\d{4}[^.\n]{0,200}?(?=all rights|[.\n]|$)"


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return the best licence match for each passage scoring at least ``min_dice``, breaking ties by name.

    ``templates`` are (licence name, text) pairs. The output columns are the row's ``key``, the passage's ``scope``
    (line, paragraph, text or run), its zero-based index in that scope (``place``), ``license`` and ``dice``. A run
    uses its first sentence's index, and is dropped if another scope gives the row the same licence and score.
    """
    templates = standard_templates() if templates is None else templates
    if (
        not 0 < min_dice <= 1
        or sum(len(template_text) for _, template_text in templates)
        > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"min_dice must be in (0, 1], and templates at most {MAX_TEMPLATE_CHARS} characters in all"
        )
    template_bigrams = stage(_template_bigrams(docs, templates))
    texts = docs.select(row_key(), "text")
    candidates = stage(_find_candidate_templates(texts, template_bigrams, min_dice))
    texts = stage(
        texts.join(
            stage(candidates.select("key").distinct()), "key", "left_semi"
        ).distinct()
    )

    matches = _match_passages(texts, template_bigrams, min_dice).unionByName(
        _match_sentence_runs(texts, candidates, template_bigrams, min_dice)
    )
    is_run = F.col("scope") == "run"
    has_only_runs = F.every(is_run).over(Window.partitionBy("key", "license", "dice"))
    return (
        matches.withColumn("is_kept", ~is_run | has_only_runs)
        .filter("is_kept")
        .drop("is_kept")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` with its ``dice`` score, and all matched ``licenses``, sorted.

    Unmatched texts, including those that are null or have fewer than two words, get nulls and an empty list.
    """
    matches_by_key = (
        find_license_matches(docs, templates, min_dice)
        .groupBy("key")
        .agg(
            F.min_by("license", F.struct(-F.col("dice"), "license")).alias("license"),
            F.max("dice").alias("dice"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
    )
    rows = docs.select(row_key()).join(matches_by_key, "key", "left")
    return rows.selectExpr(
        "key.doc_id", "license", "dice", "coalesce(licenses, array()) AS licenses"
    )


def _find_candidate_templates(
    texts: DataFrame, template_bigrams: DataFrame, min_dice: float
) -> DataFrame:
    """Return the (text, template) pairs that would reach ``min_dice`` if their shared bigrams were contiguous."""
    bigrams = texts.select("key", F.inline(_bigram_set("text"))).select(
        "key", F.explode("bigrams").alias("bigram")
    )
    shared_bigrams = bigrams.join(
        F.broadcast(template_bigrams.select("bigram").distinct()), "bigram", "left_semi"
    )
    shared_bigrams = shared_bigrams.groupBy("key").agg(
        F.explode(F.collect_set("bigram")).alias("bigram")
    )
    pairs = shared_bigrams.join(F.broadcast(template_bigrams), "bigram").groupBy(
        "key", "template", "license", "template_size"
    )
    return (
        pairs.count()
        .filter(
            _dice_coefficient(F.col("count"), F.col("count"), F.col("template_size"))
            >= min_dice
        )
        .drop("count")
    )


def _match_passages(
    texts: DataFrame, template_bigrams: DataFrame, min_dice: float
) -> DataFrame:
    min_size, max_size = template_bigrams.agg(
        F.min("template_size"), F.max("template_size")
    ).first()

    size = F.col("size")
    clamped_size = F.greatest(F.lit(min_size), F.least(size, F.lit(max_size)))
    bigram_sets = _split_passages(texts).select(
        "key", "scope", "place", F.inline(_bigram_set("passage"))
    )
    bigrams = bigram_sets.filter(
        _dice_coefficient(F.least(size, clamped_size), size, clamped_size) >= min_dice
    ).select("key", "scope", "place", "size", F.explode("bigrams").alias("bigram"))
    template_size = F.col("template_size")
    scores = (
        bigrams.join(F.broadcast(template_bigrams), "bigram")
        .filter(
            _dice_coefficient(F.least(size, template_size), size, template_size)
            >= min_dice
        )
        .groupBy(
            "key", "scope", "place", "size", "template", "license", "template_size"
        )
        .agg(
            _dice_coefficient(F.count_distinct("bigram"), size, template_size).alias(
                "dice"
            )
        )
    )
    best_license = F.min_by("license", F.struct(-F.col("dice"), "license")).alias(
        "license"
    )
    passages = scores.filter(F.col("dice") >= min_dice).groupBy("key", "scope", "place")
    return passages.agg(best_license, F.max("dice").alias("dice"))


def _match_sentence_runs(
    texts: DataFrame,
    candidates: DataFrame,
    template_bigrams: DataFrame,
    min_dice: float,
) -> DataFrame:
    """Return the runs of consecutive sentences that match a template.

    The first and last sentences must contain a shared bigram; otherwise a shorter run would score higher.
    """
    pair_keys = ["key", "template"]
    bigram_lookup = F.broadcast(
        template_bigrams.select("template", "bigram", F.lit(True).alias("is_shared"))
    )
    bigrams = (
        _positional_bigrams(texts)
        .join(candidates, "key")
        .join(bigram_lookup, ["template", "bigram"], "left")
    )
    bigrams = stage(
        _filter_candidate_blocks(
            _assign_blocks(bigrams.drop("bigram"), min_dice), min_dice
        )
    )

    start = F.min(F.when(F.col("may_start"), F.col("position"))).alias("start")
    run_starts = (
        bigrams.groupBy(*pair_keys, F.col("first").alias("place"))
        .agg(start, F.min("block").alias("block"), F.count("is_shared").alias("shared"))
        .filter("shared > 0 AND start IS NOT NULL")
        .selectExpr(
            *pair_keys, "place", "start", "explode(array(block, block + 1)) AS block"
        )
    )
    incremental_counts = (
        bigrams.join(run_starts, [*pair_keys, "block"])
        .filter("position >= start AND previous < start")
        .groupBy(*pair_keys, "license", "template_size", "place", "last")
        .agg(F.count("*").alias("size"), F.count("is_shared").alias("shared"))
    )
    cumulative_window = (
        Window.partitionBy(*pair_keys, "place")
        .orderBy("last")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    shared_count = F.sum("shared").over(cumulative_window)
    size = F.sum("size").over(cumulative_window)
    template_size = F.col("template_size")
    runs = incremental_counts.withColumns(
        {
            "dice": _dice_coefficient(shared_count, size, template_size),
            "margin": 3 * shared_count - size - template_size,
        }
    )
    return _resolve_overlapping_runs(
        runs.filter((F.col("shared") > 0) & (F.col("dice") >= min_dice))
    )


def _resolve_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Among overlapping runs, keep the one with the highest ``margin`` (shared minus unshared bigrams).

    Otherwise the first two clauses of BSD-3-Clause, for example, would also match BSD-2-Clause.
    """
    run = F.struct((-F.col("margin")).alias("rank"), "license", "place", "last", "dice")
    best_per_span = runs.groupBy("key", "place", "last").agg(
        F.min_by(run, F.struct(-F.col("dice"), "license")).alias("run")
    )
    ranked = best_per_span.groupBy("key").agg(
        F.sort_array(F.collect_list("run")).alias("runs")
    )

    def append_if_disjoint(acc: Column, run: Column) -> Column:
        overlaps = F.exists(
            acc,
            lambda other: (other["place"] <= run["last"])
            & (run["place"] <= other["last"]),
        )
        return F.when(overlaps, acc).otherwise(F.concat(acc, F.array(run)))

    selected_runs = ranked.select(
        "key", F.inline(F.aggregate("runs", F.slice("runs", 1, 0), append_if_disjoint))
    )
    return selected_runs.select(
        "key", F.lit("run").alias("scope"), "place", "license", "dice"
    )


def _positional_bigrams(texts: DataFrame) -> DataFrame:
    """Return each ``bigram`` with its ``position`` and the position of its ``previous`` occurrence.

    ``first`` and ``last`` are the sentence indices of its two words.
    """
    texts = texts.repartition(shuffle_partitions(texts.sparkSession), "key")
    sentences = texts.select(
        "key",
        F.posexplode(F.split(_normalize_text("text"), SENTENCE_BREAK)).alias(
            "last", "text"
        ),
    )
    words = sentences.select(
        "key", "last", F.posexplode(_words("text")).alias("offset", "word")
    )
    word_window = Window.partitionBy("key").orderBy("last", "offset")
    bigrams = words.select(
        "key",
        "last",
        F.lag("last").over(word_window).alias("first"),
        (F.lag("offset").over(word_window) == 0).alias("opens_sentence"),
        F.row_number().over(word_window).alias("position"),
        F.xxhash64(F.lag("word").over(word_window), "word").alias("bigram"),
    ).filter("position > 1")
    previous_position = F.lag("position", 1, -1).over(
        Window.partitionBy("key", "bigram").orderBy("position")
    )
    return bigrams.withColumn("previous", previous_position)


def _assign_blocks(bigrams: DataFrame, min_dice: float) -> DataFrame:
    """Split each text into blocks with more distinct bigrams than the size bound, so a match spans at most two."""
    max_match_size = F.ceil(F.col("template_size") * (2 - min_dice) / min_dice)
    segment_start = F.col("position") - F.col("position") % (2 * max_match_size)
    is_first_occurrence = F.col("previous") < segment_start
    distinct_count = F.count_if(is_first_occurrence).over(
        Window.partitionBy("key", "template", segment_start).orderBy("position")
    )
    preceding_window = (
        Window.partitionBy("key", "template")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_boundaries = bigrams.withColumn(
        "ends_block", is_first_occurrence & (distinct_count == max_match_size + 1)
    )
    return with_boundaries.withColumn(
        "block", F.count_if("ends_block").over(preceding_window)
    ).drop("ends_block")


def _filter_candidate_blocks(bigrams: DataFrame, min_dice: float) -> DataFrame:
    """Keep adjacent block pairs with enough shared bigrams to match, and flag possible run starts as ``may_start``."""
    block_window = Window.partitionBy("key", "template").orderBy("block")

    def count_shared_through(block_offset: int) -> Column:
        return F.count("is_shared").over(
            block_window.rangeBetween(Window.unboundedPreceding, block_offset)
        )

    def may_reach_min_dice(shared_count: Column) -> Column:
        return (
            _dice_coefficient(shared_count, shared_count, F.col("template_size"))
            >= min_dice
        )

    may_match_with_next, may_match_with_previous = (
        may_reach_min_dice(
            count_shared_through(end_offset) - count_shared_through(end_offset - 2)
        )
        for end_offset in (1, 0)
    )
    candidates = bigrams.withColumns(
        {"leads": may_match_with_next, "follows": may_match_with_previous}
    ).filter("leads OR follows")
    return candidates.withColumn("may_start", F.expr("leads AND opens_sentence")).drop(
        "leads", "follows", "opens_sentence"
    )


def _split_passages(texts: DataFrame) -> DataFrame:
    """Split texts into line, paragraph and full-text passages, skipping those that duplicate a narrower scope."""
    with_paragraphs = texts.select(
        "key", "text", F.split("text", PARAGRAPH_BREAK).alias("paragraphs")
    )
    passages_by_scope = {
        "line": F.split("text", "\n"),
        "paragraph": F.transform(
            "paragraphs", lambda paragraph: F.when(paragraph.contains("\n"), paragraph)
        ),
        "text": F.array(F.when(F.size("paragraphs") > 1, F.col("text"))),
    }
    scope_structs = (
        F.struct(F.lit(scope).alias("scope"), passages.alias("passages"))
        for scope, passages in passages_by_scope.items()
    )
    scopes = with_paragraphs.select("key", F.inline(F.array(*scope_structs)))
    return scopes.select(
        "key", "scope", F.posexplode("passages").alias("place", "passage")
    ).filter("passage != ''")


def _template_bigrams(
    docs: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    license_names, template_texts = (
        F.lit([template[index] for template in templates]).cast("array<string>")
        for index in (0, 1)
    )
    licenses = docs.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(license_names).alias("template", "license")
    )
    bigram_sets = licenses.select(
        "*", F.inline(_bigram_set(F.get(template_texts, "template")))
    )
    return bigram_sets.selectExpr(
        "template", "license", "size AS template_size", "explode(bigrams) AS bigram"
    )


def _normalize_text(text: Column | str) -> Column:
    return F.regexp_replace(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), IGNORED, " "
    )


def _words(normalized: Column | str) -> Column:
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigram_set(text: Column | str) -> Column:
    """Return an array of one struct: the normalized text's distinct hashed ``bigrams`` and their count, ``size``.

    Passing each step's result to the next as a lambda argument makes Spark compute it only once.
    """
    words = F.array(_words(_normalize_text(text)))

    def hash_distinct_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        return F.array_distinct(
            F.transform(
                next_tokens,
                lambda token, index: F.xxhash64(F.get(tokens, index), token),
            )
        )

    return F.transform(
        F.transform(words, hash_distinct_bigrams),
        lambda bigrams: F.struct(
            bigrams.alias("bigrams"), F.size(bigrams).alias("size")
        ),
    )


def _dice_coefficient(shared_count: Column, size: Column, other_size: Column) -> Column:
    return F.try_divide(2 * shared_count, size + other_size)
