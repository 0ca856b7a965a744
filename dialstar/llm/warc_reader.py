"""Read WARC archives in parallel byte-range splits, verifying every record boundary.

A page can itself contain a WARC record, so a header found mid-file may be a false positive. A
boundary can only be verified by following the record chain from the start of the file. Each task
therefore emits the *candidate* records in its split with their next-record offsets, and pointer
jumping keeps those reachable from offset 0: first within each split, then across splits in Spark.
Only offsets are shuffled.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dialstar.llm.task_files import open_file
from dialstar.llm.warc_format import WarcRecord, ArchiveSplit
from dialstar.llm.workers import SLICE_BYTES, map_batches
from dialstar.sources.scratch import materialize

log = logging.getLogger(__name__)

SPLIT_BYTES = 32 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "payload_digest": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when an archive's record chain ends before the end of the file."""


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read records from a WARC file, folder or glob pattern, uncompressed or gzipped per record.

    Each row has ``file``, ``offset``, ``record_type``, ``record_id``, ``target_uri``, the declared
    ``payload_digest``, all header ``fields`` by lowercase name, and the untruncated ``payload``.
    Empty files and folders produce no rows. A truncated or corrupt file raises an error; if
    ``strict`` is false, a warning is logged and the records before the corruption are returned.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("path").alias("file"), "length")
    )
    files = materialize(files.where(col("length") > 0))
    num_splits = ceil(col("length") / split_bytes)
    num_partitions, max_splits = (
        n or 1 for n in files.agg(F.sum(num_splits), F.max(num_splits)).first()
    )
    split_starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.withColumn("start", explode(split_starts)).select(
        "file", "start", least(col("start") + split_bytes, "length").alias("end")
    )
    schema = "file string, offset long, successor long, exit long"
    candidates = materialize(
        map_batches(splits.repartition(num_partitions), _find_candidates, schema)
    )
    ranges = _find_reachable_ranges(candidates, max_splits)
    _validate_archive_ends(files, ranges, strict)
    return map_batches(
        ranges.repartition(num_partitions),
        _read_ranges,
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
    )


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each candidate record's ``successor`` and its chain's ``exit`` offset for the split."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        with open_file(split["file"]) as file:
            candidates = list(
                ArchiveSplit(file, split["start"], split["end"]).candidates()
            )
        if not candidates:
            continue
        offsets, successors = np.array(candidates).T
        next_idx = np.minimum(offsets.searchsorted(successors), len(candidates) - 1)
        pointers = np.where(
            offsets[next_idx] == successors, next_idx, np.arange(len(candidates))
        )
        for _ in range(len(candidates).bit_length()):
            pointers = pointers[pointers]
        columns = {
            "offset": offsets,
            "successor": successors,
            "exit": successors[pointers],
        }
        yield pa.record_batch({"file": [split["file"]] * len(candidates), **columns})


def _find_reachable_ranges(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return the entry ``offset`` and ``exit`` of each split reachable from the start of its file.

    Each iteration marks the targets of reached candidates and doubles the distance of every jump.
    """
    join_keys = ["file", "offset"]
    is_first = col("offset") == 0
    exits = candidates.select("file", "exit").distinct().toDF(*join_keys)
    entries = candidates.where(is_first).unionByName(
        candidates.join(exits, join_keys, "semi")
    )
    pointers = materialize(
        entries.withColumns({"target": col("exit"), "reached": is_first})
    )
    for _ in range((max_splits - 1).bit_length()):
        reached_targets = (
            pointers.where("reached").select("file", "target", "reached").distinct()
        )
        next_hops = pointers.select(*join_keys, "target").toDF(
            "file", "target", "onward"
        )
        pointers = materialize(
            pointers.join(reached_targets.toDF(*join_keys, "landed"), join_keys, "left")
            .join(next_hops, ["file", "target"], "left")
            .select(
                *join_keys,
                "exit",
                coalesce("onward", "target").alias("target"),
                coalesce("landed", "reached").alias("reached"),
            )
        )
    return pointers.where("reached").select(*join_keys, "exit")


def _validate_archive_ends(files: DataFrame, ranges: DataFrame, strict: bool) -> None:
    chain_ends = ranges.groupBy("file").agg(F.max("exit").alias("end"))
    corrupt_files = (
        files.join(chain_ends, "file", "left")
        .fillna(0)
        .where(col("end") != col("length"))
    )
    count, example = corrupt_files.agg(
        F.count("*"), F.min(struct("file", "end"))
    ).first()
    if count:
        message = f"{count} archives are damaged, such as {example.file} at byte {example.end}."
        if strict:
            raise CorruptArchiveError(message)
        log.warning(message)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        with open_file(byte_range["file"]) as file:
            split, offset, rows, buffered_bytes = (
                ArchiveSplit(file, byte_range["offset"], byte_range["exit"]),
                byte_range["offset"],
                [],
                0,
            )
            while offset < byte_range["exit"]:
                record = split.record(offset)
                rows.append(_record_to_row(byte_range["file"], offset, record))
                offset, buffered_bytes = record.successor, buffered_bytes + len(
                    record.block
                )
                if buffered_bytes >= SLICE_BYTES or offset >= byte_range["exit"]:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0


def _record_to_row(file: str, offset: int, record: WarcRecord) -> dict[str, object]:
    return {
        "file": file,
        "offset": offset,
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "target_uri": record.fields.get("warc-target-uri"),
        "payload_digest": record.payload_digest,
        "fields": list(record.fields.items()),
        "payload": record.payload,
    }
