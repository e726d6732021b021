"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Each document's expected copy count is ``target / source_size``. The cumulative sum of these counts,
shifted by one random offset per source, gives each document an interval. The document is sampled
once per integer in that interval, so its copy count is the expected count rounded down or up.
Documents are sorted by size, which keeps each source's sampled word count within one document's
size of its target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedsieve.llm.prefix_sums import with_prefix_sums
from feedsieve.llm.rows import (
    pack_rows,
    row_hash,
    unpack_rows,
    sanitize_text,
    word_count,
)
from feedsieve.operators.lookup import join_lookup
from feedsieve.storage import materialize

# Fixed point, so that sums are exact and do not depend on the order of addition.
_COPIES_TYPE = "decimal(26,12)"
_OFFSET_RESOLUTION = 10**12


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged by its :func:`plan_mix` copy count."""
    sized_docs = pack_rows(
        docs, source=col("source"), id=col("doc_id"), size=word_count(sanitize_text())
    )
    sizes = materialize(sized_docs.drop("row"), "sizes").frame
    plan = _sample_copies(
        sized_docs,
        sizes,
        _compute_source_targets(sizes, weights, share, max_epochs),
        seed,
        row_hash(),
    )
    return unpack_rows(
        plan.select("row", explode(array_repeat(lit(True), col("copies"))))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document, without shuffling any text.

    Returns one row per input row: ``doc_id``, ``size`` and ``source_size`` in words, the source's
    ``target``, the sampled word count ``taken``, ``source`` and ``copies``. The result is
    deterministic for a given input and seed, regardless of partitioning. Null is treated as a
    regular source. Null and empty texts have size 0 and are sampled at their source's rate; sources
    with no words are excluded. Duplicate rows and rows with a null id are sampled individually.

    Args:
        weights: rows of ``source`` and ``weight``, summed per source. Sources without a positive
            weight are excluded.
        share: total word budget, as a multiple of the corpus size.
        max_epochs: cap on each source's target, as a multiple of its size. Any excess is
            redistributed to the other sources by weight, so the mix falls short of the budget only
            if every source is capped.
    """
    size = word_count(sanitize_text()).alias("size")
    sizes = materialize(
        docs.select("source", col("doc_id").alias("id"), size), "sizes"
    ).frame
    return _sample_copies(
        sizes, sizes, _compute_source_targets(sizes, weights, share, max_epochs), seed
    ).select(
        col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    order = asc_nulls_last("source")
    sources = docs.select("source").distinct().repartitionByRange(order)
    sources = materialize(
        sources.withColumn("part", spark_partition_id()), "sources"
    ).frame
    with_counts = sources.withColumns(
        {"corpus": lit("all"), "sources": lit(1).cast("bigint")}
    )
    weight_index = (col("sources_before") % len(weights)).cast("int")
    return with_prefix_sums(
        with_counts, ["sources"], ["corpus", "part"], [order]
    ).select("source", lit(list(map(float, weights)))[weight_index].alias("weight"))


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return struct(col("source").alias("name")).alias("source_key")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute ``source_size``, ``target`` and the number of ``documents`` for each source."""
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    sources, _, totals = materialize(
        sizes.groupBy(_source_key())
        .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
        .join(
            weights.groupBy(_source_key()).agg(F.sum(weight).alias("sum")),
            "source_key",
            "left",
        )
        .withColumn("weight", greatest(col("sum").cast("double"), lit(0.0))),
        "sources",
        words=F.sum("source_size"),
        weight=F.sum(weight),
    )
    budget = share * (totals["words"] or 0)
    uncapped_weight = totals["weight"]
    words_per_weight = 0.0
    n_capped = 0
    capped_words = 0.0
    while uncapped_weight:
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        is_capped = weight * words_per_weight > cap
        prev_n_capped = n_capped
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped:
            break
    target = least(cap, weight * words_per_weight).alias("target")
    return sources.select("source_key", "source_size", target, "documents")


def _with_expected_copies(
    sized_docs: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Join the source ``targets`` and add each row's ``expected`` copy count and sort keys."""
    keyed = sized_docs.select(
        "*", _source_key(), xxhash64(lit(seed), "id").alias("lot")
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    # sqrt(n) buckets keep both the bucket count and bucket size small, even if all sizes are equal.
    bucket = pmod("lot", ceil(sqrt("documents")))
    return join_lookup(keyed, targets, "source_key", spread_by="lot").withColumns(
        {"expected": sampling_rate.cast(_COPIES_TYPE), "lane": bucket}
    )


def _sample_copies(
    sized_docs: DataFrame,
    sizes: DataFrame,
    targets: DataFrame,
    seed: int,
    *tie_breakers: Column,
) -> DataFrame:
    """Add each row's ``copies``. ``sizes`` holds the same rows, materialized without the text."""
    cumulative = with_prefix_sums(
        _with_expected_copies(sized_docs, targets, seed),
        ["expected"],
        ["source_key", "size", "lane"],
        ["lot", "id", *tie_breakers],
        outline=_with_expected_copies(sizes, targets, seed),
    )
    offset = (
        pmod(xxhash64(lit(seed), "source_key"), lit(_OFFSET_RESOLUTION))
        / _OFFSET_RESOLUTION
    )
    start = col("expected_before") + offset.cast(_COPIES_TYPE)
    n_copies = floor(start + col("expected")) - floor(start)
    return cumulative.withColumn("copies", n_copies.cast("int"))
