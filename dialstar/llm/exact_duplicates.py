"""Exact deduplication of an append-only document directory using stateful streaming.

The query keeps one state entry per digest in RocksDB, with no expiry. Each entry tracks the first
document seen with that digest (the *anchor*), the document to keep, and the number of copies.
Documents are referenced by id and *locator* (file path and row index); the state holds no text.

A document whose digest has already been seen is a *candidate* duplicate. Its text and the anchor's
are fetched by locator and compared in full, so a hash collision can never merge different texts.
Incremental runs read only the new files and the anchors they match.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    explode,
    least,
    lit,
    lower,
    md5,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from dialstar.functions.columns import ColumnLike, to_column
from dialstar.llm.corpus import lower_ascii, null_to_empty, table_path, temp_column_name
from dialstar.operators.skew import MAX_SALTS, broadcast_if_small, lookup_join
from dialstar.sources.folders import TemporaryFolder
from dialstar.sources.scratch import materialize, scratch_scope, shared_folder
from dialstar.sources.store import Store

# Length of the SHA-256 prefix used as the state key.
KEY_BYTES = 16

# Approximate micro-batch size. Limits the work lost if a run is interrupted during a backlog.
BATCH_BYTES = 1 << 40

# Target candidates per salt bucket in a large group. The anchor is replicated to each bucket.
HITS_PER_LOT = 64

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's changes instead of a full state snapshot.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory budget across an executor's partitions, and disable disk preallocation.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "128",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class CopyIndex:
    """Incremental index of exact duplicates in the Parquet file or directory at ``path``.

    Texts of any length are compared in full after ASCII lowercasing; null is treated as empty.
    Each duplicate group keeps the row with the highest ``doc_id``. Null ids rank lowest, and ties
    go to the last row in storage order. Empty input produces empty output. Columns other than
    ``doc_id`` and ``text`` are ignored.

    Files may be added to the directory but not modified. Without a ``state_dir``, the index
    persists only for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, path: str, state_dir: str | None = None):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._root = state_dir or TemporaryFolder(spark, shared_folder(spark)).path
        self._schema = spark.read.parquet(self._path).select("doc_id", "text").schema

    def catch_up(self, batch_bytes: int = BATCH_BYTES) -> "CopyIndex":
        """Ingest new files. An interrupted run resumes from its last checkpoint."""
        parent, _, name = self._path.rpartition("/")
        reader = self._spark.readStream.schema(self._schema).options(
            maxBytesPerTrigger=batch_bytes,
            maxFileAge="36500d",
            recursiveFileLookup=True,
        )
        # The streaming file source accepts a single file only as a glob pattern.
        docs = reader.parquet(f"{parent or '.'}/{{{name}}}")
        # The stateful query scans its input twice, so stage the digests in a separate query first.
        digests = _compute_digests(docs)
        output_dir = f"{self._root}/digests"
        self._run(
            "digests", digests.writeStream.format("parquet").option("path", output_dir)
        )
        staged_digests = self._spark.readStream.schema(digests.schema).parquet(
            output_dir
        )
        writer = _build_log_entries(staged_digests).writeStream.outputMode("update")
        self._run("state", writer.foreachBatch(self._record_batch))
        return self

    def verdicts(self) -> DataFrame:
        """Return the deduplication result for each document.

        Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``locator``.
        """
        store = Store(self._spark, self._root)
        docs, updates = _split(store.read("log"))
        # State values increase monotonically, so the max over all updates is the current state.
        groups = updates.groupBy("key").agg(
            F.max("keeper").alias("keeper"), F.max("copies").alias("copies")
        )
        joined = lookup_join(docs, materialize(groups), ["key"], ["locator"], "left")
        if store.properties["collisions"]:
            collision_keys = store.read("collisions")
            resolved = self._group_by_text(docs.join(collision_keys, "key", "semi"))
            joined = joined.join(collision_keys, "key", "anti").unionByName(resolved)
        kept_doc = coalesce("keeper", struct("doc_id", "locator"))
        return joined.select(
            "doc_id",
            kept_doc["doc_id"].alias("keep_id"),
            coalesce("copies", lit(1)).alias("group_size"),
            (kept_doc["locator"] == col("locator")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "locator",
        )

    def _run(self, name: str, writer: DataStreamWriter) -> None:
        """Run a streaming query from its checkpoint until all available data is processed."""
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self._root}/_streams/{name}"
        )
        with _with_default_conf(self._spark, _STATE_STORE_CONF):
            query = checkpointed_writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _record_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's log entries together with any hash collisions found in it."""
        store = Store(self._spark, self._root)
        # Evaluate the batch even on a replay, otherwise the state store does not advance.
        written = store.append("log", batch_df)
        if batch_id < store.properties.get("batches", 0):
            return
        with scratch_scope(self._spark):
            detected = store.append(
                "collisions", self._collisions(store.read("log", only=written))
            )
        collision_count = store.properties.get("collisions", 0) + detected.rows
        store.properties |= {"batches": batch_id + 1, "collisions": collision_count}
        store.commit()

    def _collisions(self, entries: DataFrame) -> DataFrame:
        """Return the keys for which a new document's text differs from its anchor's."""
        docs, updates = _split(entries)
        n_salts = least(ceil(col("copies") / HITS_PER_LOT), lit(MAX_SALTS))
        pairs = materialize(
            lookup_join(docs, updates, ["key"], ["locator"])
            .filter(col("locator") != col("anchor"))
            .select(
                "key",
                "locator",
                "anchor",
                pmod(xxhash64("locator"), n_salts).alias("lot"),
            )
        )
        texts = self._fetch(
            pairs.select(explode(array("locator", "anchor")).alias("locator"))
        )
        anchor_keys = pairs.select("anchor", "lot").distinct()
        anchors = anchor_keys.join(texts.toDF("anchor", "known"), "anchor")
        text_pairs = pairs.join(texts, "locator").join(anchors, ["anchor", "lot"])
        differs = (col("text") != col("known")) & (
            lower_ascii("text") != lower_ascii("known")
        )
        return text_pairs.filter(differs).select("key").distinct()

    def _group_by_text(self, docs: DataFrame) -> DataFrame:
        """Resolve hash collisions by recomputing ``keeper`` and ``copies`` from the full text."""
        texts = self._fetch(docs).withColumn("text", lower_ascii("text"))
        docs_with_text = docs.join(texts, "locator")
        groups = docs_with_text.groupBy("text").agg(*_duplicate_group_aggs())
        return lookup_join(docs_with_text, groups, ["text"], ["locator"]).drop("text")

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch the ``text`` for each ``locator``, reading only the referenced files."""
        files = [
            unquote(row.file)
            for row in locators.select("locator.file").distinct().collect()
        ]
        if not files:
            return locators.select("locator", lit("").alias("text"))
        docs = self._spark.read.schema(self._schema).parquet(*files)
        locator_hashes = materialize(
            locators.select(_place("locator").alias("place")).distinct()
        )
        texts = docs.select(
            _row_locator().alias("locator"), null_to_empty("text").alias("text")
        )
        join_condition = _place("locator") == col("place")
        return materialize(
            texts.join(broadcast_if_small(locator_hashes), join_condition, "semi")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping all columns of the row that :class:`CopyIndex` selects.

    The input is first staged in the shared folder so that it can be streamed and given locators.
    """
    spark = docs.sparkSession
    path = f"{TemporaryFolder(spark, shared_folder(spark)).path}/documents"
    # Temporary names keep input columns from colliding with the locator or file metadata columns.
    names = [
        name if name in ("doc_id", "text") else temp_column_name()
        for name in docs.columns
    ]
    docs.toDF(*names).write.parquet(path)
    results = CopyIndex(spark, path).catch_up().verdicts()
    dropped = materialize(
        results.filter(~col("kept")).select(_place("locator").alias("place"))
    )
    staged = spark.read.parquet(path).withColumn("place", _place(_row_locator()))
    deduplicated = staged.join(broadcast_if_small(dropped), "place", "anti")
    return deduplicated.select(*names).toDF(*docs.columns)


def _compute_digests(docs: DataFrame) -> DataFrame:
    digest = unhex(sha2(lower_ascii("text"), 256))
    return docs.select(
        "doc_id", _row_locator().alias("locator"), digest.alias("digest")
    )


def _build_log_entries(digests: DataFrame) -> DataFrame:
    """Emit one row per incoming document and one per updated state entry that has duplicates."""
    docs = digests.withColumn("key", substring("digest", 1, KEY_BYTES))
    # The batch timestamp is checkpointed, so anchors are stable across replays and later batches.
    timestamped = docs.withColumn("seen", current_timestamp())
    anchor = F.min(struct("seen", "doc_id", "locator"))["locator"]
    state = timestamped.groupBy("key").agg(
        anchor.alias("anchor"), *_duplicate_group_aggs()
    )
    return docs.unionByName(state.filter(col("copies") > 1), allowMissingColumns=True)


def _duplicate_group_aggs() -> list[Column]:
    return [
        F.max(struct("doc_id", "locator")).alias("keeper"),
        count("*").alias("copies"),
    ]


def _split(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split log entries into document rows and state updates."""
    is_update = col("copies").isNotNull()
    return (
        entries.filter(~is_update).select("key", "doc_id", "locator", "digest"),
        entries.filter(is_update).select("key", "anchor", "keeper", "copies"),
    )


def _row_locator() -> Column:
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return struct(file_path.alias("file"), row_index.alias("row"))


def _place(locator: ColumnLike) -> Column:
    """Hash a locator to 16 bytes. Unlike paths, hashes are no larger in memory than on disk."""
    file_path = to_column(locator)["file"]
    row_index = to_column(locator)["row"]
    return unhex(md5(concat_ws("#", file_path, row_index)))


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the settings that are not already set on the session."""
    missing_keys = settings.keys() - spark.conf.getAll.keys()
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def find_exact_duplicates(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return each document's duplicate group and whether the document is kept."""
    index = CopyIndex(spark, table_path(data_dir, "documents"), state_dir)
    return index.catch_up().verdicts().drop("locator")
