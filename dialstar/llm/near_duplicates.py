"""Near-duplicate detection with HyperMinHash LSH, similarity estimation and exact verification.

Identical texts are deduplicated into one *node*. Nodes that match on a band of registers share an
LSH *bucket*. Buckets are never exploded into pairs; their nodes are partitioned into tiles of
bounded size, in two passes:

1. Compare each node with the bucket's pivot (its minimum node) and the other nodes in its tile.
   This resolves all small buckets and connects most of a large duplicate cluster at linear cost.
2. In buckets that had to be split, compare each node outside the largest component with all the
   others, so no edge is missed. Nodes with too many unique shingles to reach the threshold are
   pruned first, which eliminates buckets caused only by shared boilerplate.

Each tile is prefiltered by sketch. Only the remaining candidates' texts are fetched and compared.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from dialstar.llm.corpus import (
    null_to_empty,
    read_table,
    temp_column_name,
    with_struct_fields,
)
from dialstar.llm.hyperminhash import (
    BUCKETS,
    REGISTER,
    SimilarityFilter,
    shingle_hashes,
    build_sketch,
    split_words,
)
from dialstar.llm.tiles import BOTH_SIDES, verify_candidate_pairs, filter_candidate_rows
from dialstar.llm.workers import (
    map_batches,
    apply_text_udf,
    slice_by_size,
    sanitize_utf8,
)
from dialstar.operators.components import connected_components
from dialstar.operators.skew import broadcast_if_small, lookup_join
from dialstar.sources.scratch import materialize

JACCARD_THRESHOLD = 0.8
SHINGLE_WORDS = 5

# A tile has one or two blocks. Each block is roughly capped by whichever limit it reaches first.
BLOCK_NODES = 256
BLOCK_SHINGLES = 250_000

_TILE_KEY = ["group", "row", "column"]


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Two documents share an edge if the Jaccard similarity of their word shingle sets, after ASCII
    lowercasing, is at least ``threshold``. ``component_id`` is the smallest id in a document's
    connected component, and the document with that id is kept.

    A text with fewer than ``shingle_words`` words is a single shingle. A null text, or one without
    words, has no shingles and matches nothing. Long texts are not truncated. A null id is never
    the ``component_id`` of a group with a non-null id. Rows with the same id and text get the same
    result, and empty input gives empty output. Other columns are ignored. ``docs`` is read several
    times and must not change between reads.
    """
    return (
        _NearDuplicateSearch(docs, threshold, shingle_words).verdicts().drop("locator")
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, with all their columns."""
    results = _NearDuplicateSearch(docs, threshold, shingle_words).verdicts()
    doc_id = temp_column_name()
    locator = temp_column_name()
    duplicates = (
        results.filter(~col("kept")).select("doc_id", "locator").toDF(doc_id, locator)
    )
    condition = col("doc_id").eqNullSafe(col(doc_id)) & (_row_locator() == col(locator))
    return docs.join(
        broadcast_if_small(materialize(duplicates.distinct())), condition, "anti"
    )


class _NearDuplicateSearch:
    """Intermediate tables for one search: a sketch per row and a node per distinct text."""

    def __init__(self, docs: DataFrame, threshold: float, shingle_words: int):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle have words."
            )
        self._docs = docs.select("doc_id", "text")
        self._screen = SimilarityFilter(threshold)
        self._width = shingle_words
        sketch_col = apply_text_udf(
            docs.sparkSession,
            "text",
            partial(_sketch_texts, shingle_words),
            "struct<n_shingles: bigint, registers: binary>",
        )
        keyed_docs = self._docs.withColumns(
            {"locator": _row_locator(), "digest": _text_digest()}
        )
        self._rows = materialize(
            with_struct_fields(keyed_docs, sketch_col).drop("text")
        )
        self._nodes = materialize(
            self._rows.filter(col("n_shingles") > 0)
            .groupBy("digest", "n_shingles", "registers")
            .agg(
                F.min("doc_id").alias("first_id"),
                F.min("locator").alias("locator"),
                count("*").alias("copies"),
            )
            .withColumn("node", monotonically_increasing_id())
        )

    def verdicts(self) -> DataFrame:
        """Return one result per document, with a ``locator`` to distinguish rows sharing an id."""
        nodes = self._nodes.select("node", "digest", "first_id", "copies")
        duplicates = materialize(
            nodes.join(self._components(), "node", "left")
            .filter(col("component").isNotNull() | (col("copies") > 1))
            .select(
                "digest", "first_id", coalesce("component", "node").alias("component")
            )
        )
        min_ids = duplicates.groupBy("component").agg(F.min("first_id").alias("name"))
        labels = lookup_join(duplicates, min_ids, ["component"], ["digest"]).select(
            "digest", "name"
        )
        rows = lookup_join(
            self._rows, materialize(labels), ["digest"], ["locator"], "left"
        )
        component_id = coalesce("name", "doc_id")
        return rows.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
            "locator",
        )

    def _components(self) -> DataFrame:
        members = self._bucket_members()
        grouped = self._with_weights(members.select("group", "node").distinct())
        # In this pass, half-size blocks reduce comparisons without extra replication.
        n_blocks = _blocks_for(2 * col("weight")).alias("blocks")
        blocks = materialize(
            grouped.groupBy("group").agg(n_blocks).filter(col("blocks") > 1)
        )
        edges = self._links(_build_pivot_tiles(grouped, blocks))
        components = connected_components(edges, "one", "other")
        if blocks.isEmpty():
            return components

        unresolved = members.join(broadcast_if_small(blocks), "group", "semi").drop(
            "group"
        )
        regrouped = materialize(_group_by_largest_component(unresolved, components))
        candidates = self._with_weights(
            regrouped.join(self._loners(regrouped), "node", "anti")
        )
        new_edges = self._links(_build_cross_component_tiles(candidates))
        if new_edges.isEmpty():
            return components
        all_edges = components.toDF("one", "other").union(new_edges)
        return connected_components(all_edges, "one", "other")

    def _bucket_members(self) -> DataFrame:
        """Return the members of each multi-node bucket, with its minimum node as ``group``.

        Near duplicates share dozens of buckets. Grouping those buckets avoids repeat comparisons.
        """
        band_registers = self._screen.band_registers
        band_bytes = band_registers * REGISTER.itemsize
        bands = [
            xxhash64(
                lit(band), substring("registers", band * band_bytes + 1, band_bytes)
            )
            for band in range(BUCKETS // band_registers)
        ]
        banded = self._nodes.select(explode(array(*bands)).alias("bucket"), "node")
        shared_buckets = materialize(
            banded.groupBy("bucket")
            .agg(F.min("node").alias("group"), count("*").alias("size"))
            .filter(col("size") > 1)
            .drop("size")
        )
        return materialize(lookup_join(banded, shared_buckets, ["bucket"], ["node"]))

    def _with_weights(self, rows: DataFrame) -> DataFrame:
        """Add ``weight``, the fraction of a block's capacity that each node uses."""
        fraction = least(col("n_shingles") / BLOCK_SHINGLES, lit(1))
        weight = greatest(fraction, lit(1 / BLOCK_NODES))
        return materialize(
            rows.join(self._nodes.select("node", weight.alias("weight")), "node")
        )

    def _loners(self, rows: DataFrame) -> DataFrame:
        """Return nodes that share too few shingles with the others to reach the threshold."""
        nodes = materialize(self._nodes.drop("registers").join(rows, "node", "semi"))
        texts = nodes.join(self._texts(nodes), "digest").select("node", "text")
        occurrences = map_batches(
            texts,
            partial(_emit_shingle_occurrences, self._width),
            "shingle long, node long",
        )
        unique_counts = (
            occurrences.groupBy("shingle")
            .agg(when(count("*") == 1, F.min("node")).alias("node"))
            .groupBy("node")
            .count()
        )
        shared_ratio = (col("n_shingles") - col("count")) / col("n_shingles")
        return (
            nodes.join(unique_counts, "node")
            .filter(shared_ratio < self._screen.threshold)
            .select("node")
        )

    def _texts(self, nodes: DataFrame) -> DataFrame:
        """Fetch the ``text`` for each digest in ``nodes``."""
        locators = broadcast_if_small(materialize(nodes.select("locator").distinct()))
        return (
            self._docs.join(locators, _row_locator() == col("locator"), "semi")
            .select(_text_digest().alias("digest"), sanitize_utf8("text").alias("text"))
            .distinct()
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Find edges by prefiltering tiles by sketch, then comparing the candidates' texts."""
        prefilter, width = self._screen, self._width
        nodes = self._nodes.select(
            "node", "n_shingles", "registers", "digest", "locator"
        )
        tile_sketches = tiles.join(nodes, "node")
        candidates = materialize(
            tile_sketches.groupBy(*_TILE_KEY).applyInArrow(
                lambda tile: filter_candidate_rows(tile, prefilter),
                tile_sketches.schema,
            )
        )
        return materialize(
            candidates.join(self._texts(candidates), "digest")
            .groupBy(*_TILE_KEY)
            .applyInArrow(
                lambda tile: verify_candidate_pairs(tile, prefilter, width),
                "one long, other long",
            )
        )


def _build_pivot_tiles(grouped: DataFrame, blocks: DataFrame) -> DataFrame:
    """Partition each group into blocks and replicate its pivot node to every block."""
    sized = lookup_join(grouped, blocks, ["group"], ["node"], "left").fillna(
        {"blocks": 1}
    )
    non_pivots = sized.filter(col("node") != col("group")).select(
        "group", "node", _block("blocks").alias("row")
    )
    pivots = non_pivots.withColumn("node", col("group")).distinct()
    return non_pivots.union(pivots).withColumns(
        {"column": lit(0), "component": col("node"), "side": lit(BOTH_SIDES)}
    )


def _group_by_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Group buckets that still span multiple components by their largest component."""
    labelled = materialize(
        members.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    largest = max_by("component", struct("count", "component"))
    mixed_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest.alias("group"), count("*").alias("components"))
        .filter(col("components") > 1)
    )
    joined = lookup_join(labelled, materialize(mixed_buckets), ["bucket"], ["node"])
    return joined.select("group", "node", "component").distinct()


def _build_cross_component_tiles(grouped: DataFrame) -> DataFrame:
    """Pair each block outside the largest component with itself and every later block.

    The largest component's blocks are numbered last.
    """
    is_outer = col("component") != col("group")
    block_counts = grouped.groupBy("group").agg(
        _blocks_for(when(is_outer, col("weight"))).alias("outer"),
        _blocks_for(when(~is_outer, col("weight"))).alias("inner"),
    )
    block = when(is_outer, _block("outer")).otherwise(col("outer") + _block("inner"))
    n_partners = col("outer") + when(is_outer, col("inner")).otherwise(0)
    paired = lookup_join(
        grouped, materialize(block_counts), ["group"], ["node"]
    ).withColumns(
        {"block": block, "partner": explode(sequence(lit(0), n_partners - 1))}
    )
    side = when(col("block") == col("partner"), BOTH_SIDES).otherwise(col("block"))
    return paired.select(
        "group",
        least("block", "partner").alias("row"),
        greatest("block", "partner").alias("column"),
        "node",
        "component",
        side.alias("side"),
    )


def _blocks_for(weight: Column) -> Column:
    return zeroifnull(ceil(F.sum(weight)))


def _block(blocks: str) -> Column:
    return pmod(xxhash64("group", "node"), col(blocks))


def _text_digest() -> Column:
    return unhex(sha2(null_to_empty("text"), 256))


def _row_locator() -> Column:
    return xxhash64("doc_id", null_to_empty("text"))


def _sketch_texts(width: int, texts: pa.Array) -> pa.StructArray:
    hash_sets = [shingle_hashes(split_words(text), width) for text in texts.to_pylist()]
    sizes = pa.array([len(hashes) for hashes in hash_sets], pa.int64())
    registers = [
        build_sketch(hashes).tobytes() if len(hashes) else None for hashes in hash_sets
    ]
    columns = [sizes, pa.array(registers, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "registers"])


def _emit_shingle_occurrences(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct shingle per batch slice, with its node or null if it is shared."""
    for rows in (
        batch[part] for batch in batches for part in slice_by_size(batch["text"])
    ):
        hash_sets = [
            shingle_hashes(split_words(text), width)
            for text in rows["text"].to_pylist()
        ]
        node_ids = np.repeat(
            rows["node"].to_numpy(), [len(hashes) for hashes in hash_sets]
        )
        hashes = np.concatenate(hash_sets).view(np.int64)
        shingles, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        nodes = pa.array(node_ids[first_indices], mask=counts > 1)
        yield pa.record_batch({"shingle": shingles, "node": nodes})


def find_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), threshold)
