"""Mix data sources to target weights by sampling fixed-length token blocks.

1. Concatenate each source's documents in a seeded order and split them into blocks.
2. For each output shard, sample the number of slots allocated to each source.
3. Number each source's draws across shards and map them to blocks with a per-epoch pseudorandom
   permutation, so that blocks are sampled without replacement within an epoch.
4. Join slots to blocks on the block index.

These steps use only token counts. The text is read again only to build the final output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from dialstar.functions.columns import integer_divide
from dialstar.functions.draws import DEFAULT_SEED
from dialstar.llm.corpus import (
    SPACE,
    WORD,
    null_to_empty,
    read_table,
    temp_column_name,
    split_words,
)
from dialstar.operators.ordering import with_running_aggregates
from dialstar.operators.skew import broadcast_if_small
from dialstar.sources.scratch import materialize

_SHUFFLE_ROUNDS = 48

# Number of bins in the range join that maps each draw to its source.
_LOOKUP_CELLS = 4096


@dataclass(frozen=True)
class MixtureConfig:
    """Configures how much to sample from each source.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (zero-based, in
    code point order, nulls last). For example, ``F.sqrt("source_size")`` is temperature sampling.
    The token budget is ``total_share`` times the corpus size, allocated by weight. Each source is
    capped at ``max_epochs`` times its size, and any excess is reallocated to the others by weight.
    """

    weight: Column
    total_share: float = 1.0
    max_epochs: float = 1.0
    block_tokens: int = 2048
    shard_blocks: int = 4096
    seed: int = DEFAULT_SEED


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources are excluded from the mixture."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in ``source_rank`` order."""
    return get(lit(list(weights)), col("source_rank") % len(weights))


class Mixture:
    """Weighted mixture of documents with ``doc_id``, ``source`` and ``text``. Tokens are words.

    Each source contributes its target, rounded to a whole token. The result is deterministic for a
    given input and seed, regardless of partitioning. Null is treated as a regular source. Null or
    empty texts have size 0 and are never sampled; long texts span multiple blocks. Duplicate rows
    count as separate documents, and empty input produces empty output. Other columns do not affect
    sampling.
    """

    def __init__(self, docs: DataFrame, config: MixtureConfig):
        self._docs = docs
        self._recipe = config
        size = regexp_count(null_to_empty("text"), lit(WORD)).cast("long")
        self._sizes = materialize(
            docs.select(
                "doc_id",
                "source",
                # Non-null join key that preserves the sort order of the sources.
                coalesce(concat(lit("+"), "source"), lit("-")).alias("source_key"),
                self._doc_key().alias("doc_key"),
                size.alias("size"),
            )
        )

    @property
    def sources(self) -> DataFrame:
        """One row per ``source`` with its ``source_size``, ``weight`` and ``target``."""
        return self._plan.select("source", "source_size", "weight", "target")

    def usage(self) -> DataFrame:
        """Return each document's ``size``, tokens ``taken``, and its source's size and target."""
        sampled_counts = self._pieces.groupBy("position").agg(
            F.sum("length").alias("taken")
        )
        plan = broadcast_if_small(
            self._plan.select("source_key", "source_size", "target")
        )
        return (
            self._packed.join(sampled_counts, "position", "left")
            .join(plan, "source_key")
            .withColumn("taken", zeroifnull("taken"))
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot`` with its ``tokens``, ``source`` and ``epoch``.

        A block can be partial only at the end of a source's epoch or target.
        """
        docs = self._distinct_docs(
            self._docs.select("doc_id", "source", "text"), "doc_key"
        )
        span = struct("shard", "slot", "epoch", "position", "first", "length")
        spans_by_doc = self._pieces.groupBy("doc_key").agg(
            collect_list(span).alias("cuts")
        )
        # Wrapping the split in explode() tokenizes each text once, however many blocks it spans.
        tokenized = docs.join(spans_by_doc, "doc_key").select(
            "source", "cuts", explode(array(split_words("text"))).alias("words")
        )
        tokens = F.slice(
            "words", col("first").cast("int") + 1, col("length").cast("int")
        )
        sorted_spans = sort_array(
            collect_list(struct("position", tokens.alias("tokens")))
        )
        return (
            tokenized.select("source", "words", inline("cuts"))
            .groupBy("shard", "slot", "source", "epoch")
            .agg(flatten(sorted_spans["tokens"]).alias("tokens"))
        )

    def documents(self) -> DataFrame:
        """Return the mixture with the input columns, one row per contiguous span of a document.

        A document appears unchanged once for each epoch that samples it in full. If the last epoch
        samples only some of its blocks, ``text`` contains only the sampled words.
        """
        window = Window.partitionBy("position", "epoch").orderBy("first")
        skipped = col("first") + col("length") - F.sum("length").over(window)
        key_col = temp_column_name()
        span_col = temp_column_name()
        span = struct(
            F.min("first").alias("first"), F.sum("length").alias("length"), "size"
        )
        spans = (
            self._pieces.withColumn("skipped", skipped)
            .groupBy("position", "epoch", "skipped", "doc_key", "size")
            .agg(span.alias(span_col))
            .select(col("doc_key").alias(key_col), span_col)
        )
        start, length = (
            col(span_col)[field].cast("int") for field in ("first", "length")
        )
        spaced_words = regexp_extract_all("text", lit(f"{WORD}{SPACE}*"), 0)
        excerpt = concat_ws("", F.slice(spaced_words, start + 1, length))
        text = when(length == col(span_col)["size"], col("text")).otherwise(excerpt)
        joined = self._distinct_docs(self._docs, key_col).join(spans, key_col)
        return joined.withColumn("text", text).drop(key_col, span_col)

    def _doc_key(self) -> Column:
        """Build a key that identifies documents and sorts them in a seeded pseudorandom order."""
        doc_hash = xxhash64(
            lit(self._recipe.seed), "doc_id", "source", null_to_empty("text")
        )
        return struct(doc_hash.alias("content"), "doc_id")

    def _distinct_docs(self, docs: DataFrame, key_col: str) -> DataFrame:
        return docs.withColumn(key_col, self._doc_key()).dropDuplicates([key_col])

    @cached_property
    def _plan(self) -> DataFrame:
        """The sampling plan. Unpartitioned windows are safe, as it has only one row per source."""
        config = self._recipe
        sources = (
            self._sizes.groupBy("source_key", "source")
            .agg(F.sum("size").alias("source_size"))
            .withColumn(
                "source_rank", row_number().over(Window.orderBy("source_key")) - 1
            )
            .withColumn("weight", greatest(config.weight.cast("double"), lit(0.0)))
            .withColumn("limit", col("source_size") * float(config.max_epochs))
        )
        # Water-filling: sources reach their caps in this order. For each source, assume that all
        # preceding ones are capped and the rest share the remaining budget. The maximum of these
        # estimates is the true rate of tokens per unit weight.
        window = Window.orderBy(
            try_divide("limit", "weight").asc_nulls_last(), "source_key"
        )
        all_rows = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        budget = F.sum("source_size").over(all_rows) * float(config.total_share)
        rate_estimate = try_divide(
            budget - zeroifnull(F.sum("limit").over(preceding)),
            F.sum("weight").over(all_rows)
            - zeroifnull(F.sum("weight").over(preceding)),
        )
        rate = zeroifnull(F.max(when(col("weight") > 0, col("guess"))).over(all_rows))
        return materialize(
            sources.withColumn("guess", rate_estimate)
            .withColumn("target", least("limit", rate * col("weight")))
            .withColumn("quota", least(F.round("target").cast("long"), floor("limit")))
            .withColumn("epoch_blocks", self._blocks_for(col("source_size")))
            .withColumn(
                "draws", when(col("quota") > 0, self._draws_needed()).otherwise(0)
            )
        )

    def _blocks_for(self, n_tokens: Column) -> Column:
        return integer_divide(
            n_tokens + self._recipe.block_tokens - 1, self._recipe.block_tokens
        )

    def _draws_needed(self) -> Column:
        partial_epoch_blocks = self._blocks_for(col("quota") % col("source_size"))
        return (
            expr("quota div source_size") * col("epoch_blocks") + partial_epoch_blocks
        )

    @cached_property
    def _packed(self) -> DataFrame:
        """Each document's ``position`` and its ``end`` token offset within its source."""
        ends = {"end": col("size")}
        return materialize(
            with_running_aggregates(self._sizes, ["source_key"], ["doc_key"], ends)
        )

    @cached_property
    def _total_draws(self) -> int:
        return self._plan.agg(F.sum("draws")).first()[0] or 1

    @property
    def _shards(self) -> int:
        return -(-self._total_draws // self._recipe.shard_blocks)

    def _shard_draws(self) -> DataFrame:
        """Return the range of each source's draws assigned to each shard.

        Each slot samples a source with probability proportional to its share, so per-shard counts
        are multinomial. The counts are then rescaled slightly to make each source's total exact.
        """
        config = self._recipe
        plan = self._plan.filter(col("draws") > 0)
        total_draws = self._total_draws
        n_shards = self._shards
        bin_size = -(-total_draws // _LOOKUP_CELLS)
        end = F.sum("draws").over(Window.orderBy("source_key"))
        start = end - col("draws")
        ranges = plan.select("source_key", start.alias("low"), end.alias("high"))
        bins = sequence(
            integer_divide("low", bin_size), integer_divide(col("high") - 1, bin_size)
        )
        lookup = materialize(ranges.withColumn("cell", explode(bins)))

        random_index = pmod(xxhash64(lit(config.seed), "id"), lit(total_draws))
        draws = (
            plan.sparkSession.range(total_draws)
            .withColumn("cell", integer_divide(random_index, bin_size))
            .join(broadcast_if_small(lookup), "cell")
            .filter((random_index >= col("low")) & (random_index < col("high")))
            .select(
                "source_key", integer_divide("id", config.shard_blocks).alias("shard")
            )
        )
        # Add one extra draw per source so that even the smallest has a nonzero count to rescale.
        shard_id = pmod(xxhash64(lit(config.seed), "source_key"), lit(n_shards))
        counts = (
            draws.union(plan.select("source_key", shard_id))
            .groupBy(*draws.columns)
            .count()
        )

        window = Window.partitionBy("source_key")
        cumsum = F.sum("count").over(window.orderBy("shard"))
        total = F.sum("count").over(window)

        def rescale(count: Column) -> Column:
            return F.round(count / total * col("draws")).cast("long")

        bounds = {
            "from_draw": rescale(cumsum - col("count")),
            "to_draw": rescale(cumsum) - 1,
        }
        draw_ranges = counts.join(broadcast_if_small(plan), "source_key").withColumns(
            bounds
        )
        return draw_ranges.filter(col("from_draw") <= col("to_draw"))

    def _slots(self) -> DataFrame:
        """Assign a source ``block`` and ``stop`` token offset to each ``shard`` and ``slot``."""
        seed = lit(self._recipe.seed)
        length = self._recipe.block_tokens
        # Set the partition count explicitly: a few rows explode into many slots, so Spark must not
        # size the tasks by their input.
        max_partitions = int(
            self._docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        draws = (
            self._shard_draws()
            .repartition(min(self._shards, max_partitions), "shard")
            .withColumn("draw", explode(sequence("from_draw", "to_draw")))
            .withColumn("epoch", expr("draw div epoch_blocks"))
        )
        index = col("draw") % col("epoch_blocks")
        # A source's trailing partial block is not permuted, so a partial epoch's size is exact.
        full_blocks = integer_divide("source_size", length)
        permuted = permuted_index(
            index, full_blocks, xxhash64(seed, "source_key", "epoch")
        )
        remaining_quota = (
            col("quota") - col("epoch") * col("source_size") - index * length
        )
        window = Window.partitionBy("shard").orderBy(
            xxhash64(seed, "source_key", "draw"), "source_key", "draw"
        )
        return materialize(
            draws.withColumn(
                "block", when(index < full_blocks, permuted).otherwise(index)
            )
            .withColumn("slot", row_number().over(window) - 1)
            .withColumn(
                "stop", col("block") * length + least(remaining_quota, lit(length))
            )
            .select("source_key", "block", "shard", "slot", "epoch", "stop")
        )

    @cached_property
    def _pieces(self) -> DataFrame:
        """The document spans in each slot: ``length`` tokens starting at offset ``first``."""
        length = self._recipe.block_tokens
        start = col("end") - col("size")
        block_ids = sequence(
            *(integer_divide(pos, length) for pos in (start, col("end") - 1))
        )
        doc_blocks = self._packed.filter(col("size") > 0).withColumn(
            "block", explode(block_ids)
        )
        low = greatest(start, col("block") * length)
        high = least("end", "stop")
        return (
            doc_blocks.join(self._slots(), ["source_key", "block"])
            .filter(low < high)
            .withColumns({"first": low - start, "length": high - low})
            .select(
                "shard",
                "slot",
                "epoch",
                "position",
                "doc_key",
                "size",
                "first",
                "length",
            )
        )


def permuted_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``[0, size)`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size without
    a lookup table. Each round pairs up the indices, and a hash bit decides whether a pair swaps.
    """

    def apply_round(current: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - current, size)
        should_swap = xxhash64(key, round_number, greatest(current, partner)) < 0
        return when(should_swap, partner).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), apply_round
    )


def default_mixture_config() -> MixtureConfig:
    """Return the default config: 1.5x the corpus, at most two epochs, cyclic weights 3, 1, 2."""
    return MixtureConfig(cyclic_weights([3, 1, 2]), total_share=1.5, max_epochs=2)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the default config."""
    return Mixture(
        read_table(spark, data_dir, "documents"), default_mixture_config()
    ).usage()
