"""Jaccard similarity self-join on word shingles, using blocked sparse matrix multiplication.

If A is the document-shingle incidence matrix, A times its transpose gives all pairwise
intersection sizes. A pair that meets the similarity threshold is called a link, and only the tiles
of the product that can contain a link are computed:

1. Compute each shingle's document frequency. Shingles unique to one document contribute to no
   intersection, so rows with too many of them for their size cannot match and are pruned.
2. Deduplicate rows with identical shingle sets, then partition them into bounded-size blocks,
   co-locating rows that share rare shingles.
3. Apply prefix and positional filtering (Xiao et al., 2008): linked rows must share one of their
   rarest shingles, and its position bounds the size of the other set. Only block pairs that pass
   these filters form a tile.
4. Multiply each tile in a single task, drop the pairs below the minimum overlap for their sizes,
   and emit a spanning forest and link counts instead of individual pairs.

The result is exact, barring 64-bit hash collisions between two compared documents. Near-duplicates
that span many blocks are first connected along a spanning tree of those blocks, and tiles between
already connected rows are skipped. The tile count for such a group is therefore linear in its
size, or quadratic if every link has to be counted.

Words are compared after ASCII lowercasing. A text shorter than one shingle yields a single shingle.
Null, empty and blank texts have no shingles and never match. All input rows are processed, even
duplicate rows and ids. A component's id is null only if it contains no non-null id.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedsieve.llm.census import SHARD_BYTES, ShardCounts, with_corpus_counts
from feedsieve.llm.overlaps import (
    Incidence,
    label_components,
    count_overlaps,
    shingle_sets,
)
from feedsieve.llm.rows import (
    document_key,
    pack_rows,
    row_hash,
    unpack_rows,
    integer_divide,
)
from feedsieve.operators.graph import connected_components
from feedsieve.operators.lookup import join_lookup
from feedsieve.storage import materialize, temporary_table

BLOCK_ROWS = 768

_BLOCK_SHINGLES = 1 << 19
_TREE_FAN_OUT = 16
_LINKS_DDL = "set_key binary, root binary, n_links bigint"
_MATRIX_ROWS_DDL = (
    "copies bigint, size bigint, set_key binary, n_private bigint,"
    " leading array<bigint>, shared array<bigint>"
)


class _JoinConfig(NamedTuple):
    shingle_words: int
    least: Fraction
    count_links: bool = False
    block_rows: int = BLOCK_ROWS
    shard_bytes: int = SHARD_BYTES


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = True,
    block_rows: int = BLOCK_ROWS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row.

    Two rows are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is
    the minimum id in the row's connected component, including the row itself.
    """
    config = _JoinConfig(
        shingle_words, _to_fraction(threshold), count_links, block_rows, shard_bytes
    )
    rows = _classes(docs, config).select("*", explode(sequence(lit(1), col("copies"))))
    return rows.select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id row, unchanged, of each component from :func:`find_jaccard_components`."""
    doc_components = _classes(docs, _JoinConfig(shingle_words, _to_fraction(threshold)))
    representatives = doc_components.filter(col("key") == col("first")).select(
        "key", "size"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(row_hash()))
    ranked = (
        pack_rows(docs, key=document_key())
        .join(representatives, "key")
        .withColumn("turn", row_number)
    )
    return unpack_rows(ranked.filter((col("turn") == 1) | (col("size") == 0)))


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def _classes(docs: DataFrame, config: _JoinConfig) -> DataFrame:
    """Return ``copies``, ``size``, ``n_links`` and the component's ``first`` key per ``key``."""
    if config.shingle_words < 1 or not 0 < config.least <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    matrix = with_corpus_counts(
        docs,
        lambda texts: shingle_sets(texts, config.shingle_words).columns,
        partial(
            _build_matrix_rows, shingle_words=config.shingle_words, least=config.least
        ),
        _MATRIX_ROWS_DDL,
        config.shard_bytes,
    )
    with temporary_table(matrix, "shingle-sets") as (rows, _, _):
        candidates = rows.filter(isnotnull("set_key"))
        set_summaries = _summarize_linked_sets(
            candidates, _find_links(candidates, config)
        )
        duplicate_links = when(col("size") > 0, col("copies") - 1).otherwise(0)
        doc_components = join_lookup(
            rows.drop("leading", "shared"), set_summaries, "set_key", spread_by="key"
        ).select(
            "key",
            "copies",
            "size",
            coalesce("first", "key").alias("first"),
            coalesce("n_links", duplicate_links).alias("n_links"),
        )
        return materialize(doc_components, "classes").frame


def _build_matrix_rows(
    rows: pa.Table, counts: np.ndarray, shingle_words: int, least: Fraction
) -> pa.Table:
    """Build a shard's matrix rows. Only match candidates get a ``set_key`` and shingle arrays.

    ``shared`` holds the shingles that also occur in other documents. ``leading`` is the prefix:
    the rarest shingles after the ``n_private`` unique ones. Any match must contain one of them.
    """
    sets = shingle_sets(rows["text"], shingle_words)
    doc_freqs = ShardCounts(sets.columns, counts)[sets.columns]
    sizes = sets.sizes
    n_private = np.diff(np.searchsorted(np.flatnonzero(doc_freqs == 1), sets.bounds))
    max_unmatched = sizes + sizes * -least.numerator // least.denominator
    keys, prefixes, shared = ([None] * len(rows) for _ in range(3))
    for row in np.flatnonzero((sizes > 0) & (n_private <= max_unmatched)):
        row_slice = slice(sets.bounds[row], sets.bounds[row + 1])
        keys[row] = xxhash.xxh3_128_digest(sets.columns[row_slice].tobytes())
        rarest_first = sets.columns[row_slice][
            np.argsort(doc_freqs[row_slice], kind="stable")
        ].view(np.int64)
        prefixes[row] = rarest_first[n_private[row] : max_unmatched[row] + 1]
        shared[row] = rarest_first[n_private[row] :]
    return pa.table(
        {
            "key": rows["key"],
            "copies": rows["copies"],
            "size": sizes,
            "set_key": pa.array(keys, pa.binary()),
            "n_private": n_private,
            "leading": pa.array(prefixes, pa.list_(pa.int64())),
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def _find_links(candidates: DataFrame, config: _JoinConfig) -> DataFrame:
    """Return the local component ``root`` and link count for each linked ``set_key`` per tile."""
    sets = candidates.groupBy("set_key", "size", "n_private").agg(
        F.sum("copies").alias("copies"),
        *(first(name).alias(name) for name in ("leading", "shared")),
    )

    def multiply_tiles(blocks: DataFrame, tiles: DataFrame) -> DataFrame:
        tile_blocks = tiles.withColumn(
            "block", explode(array_distinct(array("left", "right")))
        )
        tile_links = (
            sets.select("set_key", "size", "copies", "shared")
            .join(
                blocks.select("set_key", _block_key("group", "lane").alias("block")),
                "set_key",
            )
            .join(tile_blocks, "block")
            .groupBy("left", "right")
            .applyInArrow(lambda tile: _multiply_tile(tile, config.least), _LINKS_DDL)
        )
        return materialize(tile_links, "links").frame

    members = _members(sets, config.least)
    blocks, max_buckets = _assign_blocks(members, config.block_rows)
    if config.count_links or max_buckets <= 1:
        return multiply_tiles(blocks, _tiles(blocks))
    spanning_links = multiply_tiles(blocks, _build_spanning_tiles(blocks))
    blocks, _ = _assign_blocks(
        _regroup_large_components(members, spanning_links, config.block_rows // 2),
        config.block_rows,
    )
    return spanning_links.unionByName(multiply_tiles(blocks, _tiles(blocks)))


def _members(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return the ``group`` and prefix ``entries`` of each set that shares a prefix shingle."""
    size = col("size")
    # Positional filter: if this is the rarest common shingle, the remaining ones bound the overlap.
    max_overlap = size - col("n_private") - col("pos")
    max_match_size = (
        integer_divide(
            max_overlap * (least.numerator + least.denominator), least.numerator
        )
        - size
    )
    prefix_entries = sets.select(
        "set_key", "size", "n_private", posexplode("leading")
    ).select(
        "set_key", "size", col("col").alias("shingle"), max_match_size.alias("reach")
    )
    with temporary_table(prefix_entries, "leading-shingles") as (prefix_entries, _, _):
        shared_shingles = (
            prefix_entries.groupBy("shingle")
            .agg(F.min(xxhash64("set_key")).alias("group"), count("*").alias("sets"))
            .filter(col("sets") > 1)
        )
        members = (
            join_lookup(prefix_entries, shared_shingles, "shingle", spread_by="set_key")
            .filter(isnotnull("group"))
            .groupBy("set_key", "size")
            .agg(
                F.min("group").alias("group"),
                lit(False).alias("is_connected"),
                collect_list(struct("shingle", "reach")).alias("entries"),
            )
        )
        return materialize(members, "members").frame


def _regroup_large_components(
    members: DataFrame, links: DataFrame, min_rows: int
) -> DataFrame:
    """Move each large connected component into its own group and flag it ``is_connected``."""
    components = _find_components(links)
    large_components = (
        components.groupBy("component").count().filter(col("count") >= min_rows)
    )
    with_counts = join_lookup(
        components, large_components, "component", spread_by="set_key"
    )
    is_connected = isnotnull("count")
    group = when(is_connected, xxhash64("component", "count")).otherwise(col("group"))
    updates = {"group": group, "is_connected": is_connected}
    return materialize(
        members.join(with_counts, "set_key", "left").withColumns(updates), "members"
    ).frame


def _assign_blocks(members: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Hash each member to a bucket (``lane``) in its group; also return the max bucket count."""
    n_buckets = ceil(greatest(count("*") / block_rows, F.sum("size") / _BLOCK_SHINGLES))
    groups = members.groupBy("group").agg(n_buckets.alias("lanes"))
    groups, _, metrics = materialize(groups, "groups", most=F.max("lanes"))
    joined = join_lookup(members, groups, "group", spread_by="set_key")
    return (
        joined.withColumn("lane", pmod(F.hash("set_key"), "lanes")),
        metrics["most"] or 0,
    )


def _block_key(group: str, lane: Column | str) -> Column:
    return xxhash64(group, lane)


def _build_spanning_tiles(blocks: DataFrame) -> DataFrame:
    """Return the (``left``, ``right``) block pairs that form a spanning tree of each group."""
    parent = integer_divide(col("lane"), _TREE_FAN_OUT)
    endpoints = _block_key("group", parent).alias("left"), _block_key(
        "group", "lane"
    ).alias("right")
    return blocks.filter(col("lane") > 0).select(*endpoints).distinct()


def _tiles(blocks: DataFrame) -> DataFrame:
    """Return the candidate (``left``, ``right``) block pairs, including self-pairs."""
    summaries = (
        blocks.select("group", "lanes", "is_connected", "size", inline("entries"))
        .groupBy("shingle", struct("group", "lanes", "is_connected"))
        .agg(F.min("size"), F.max("reach"))
    )
    return (
        summaries.toDF("shingle", "one", "one_size", "one_reach")
        .join(
            summaries.toDF("shingle", "other", "other_size", "other_reach"), "shingle"
        )
        .filter("one_size <= other_reach AND other_size <= one_reach")
        .filter(
            "one.group < other.group OR one.group = other.group AND NOT one.is_connected"
        )
        .select("one", "other")
        .distinct()
        .withColumn("one_lane", explode(sequence(lit(0), col("one.lanes") - 1)))
        .repartition("one", "other", "one_lane")
        .withColumn("other_lane", explode(sequence(lit(0), col("other.lanes") - 1)))
        .filter("one.group < other.group OR one_lane <= other_lane")
        .select(
            _block_key("one.group", "one_lane"), _block_key("other.group", "other_lane")
        )
        .toDF("left", "right")
    )


def _multiply_tile(tile: pa.Table, least: Fraction) -> pa.Table:
    tile = tile.sort_by("set_key")
    sizes = tile["size"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side]))
        for side in ("left", "right")
    )
    overlap = count_overlaps(
        *(Incidence.of_lists(tile["shared"].take(idx)) for idx in (left, right))
    )
    union = sizes[left, None] + sizes[right] - overlap
    is_linked = overlap * least.denominator >= union * least.numerator
    src, dst = np.nonzero(
        np.triu(is_linked, 1) if len(left) == len(tile) else is_linked
    )
    src, dst = left[src], right[dst]
    n_links = np.bincount(np.append(src, dst), copies[np.append(dst, src)], len(tile))
    roots = tile["set_key"].take(label_components(len(tile), src, dst))
    columns = {
        "set_key": tile["set_key"],
        "root": roots,
        "n_links": n_links.astype(np.int64),
    }
    return pa.table(columns).filter(n_links > 0)


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.select("set_key", "root").toDF("a", "b")
    return connected_components(edges).toDF("set_key", "component")


def _summarize_linked_sets(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Return the per-row ``n_links`` and the component's ``first`` key for each ``set_key``."""
    sets = (
        candidates.groupBy("set_key")
        .agg(F.min("key").alias("key"), F.sum("copies").alias("copies"))
        .join(
            links.groupBy("set_key").agg(F.sum("n_links").alias("others")),
            "set_key",
            "left",
        )
        .join(_find_components(links), "set_key", "left")
        .select(
            "set_key",
            "key",
            coalesce("component", "set_key").alias("component"),
            (col("copies") - 1 + coalesce("others", lit(0))).alias("n_links"),
        )
    )
    sets = materialize(sets, "linked-sets").frame
    representatives = sets.groupBy("component").agg(F.min("key").alias("first"))
    return join_lookup(sets, representatives, "component", spread_by="set_key").drop(
        "key", "component"
    )
