"""Utilities for running Python code on executors: packaging, model caching and Arrow batching."""

import hashlib
import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from dialstar.functions.columns import ColumnLike
from dialstar.llm.corpus import null_to_empty
from dialstar.sources.folders import TemporaryFolder
from dialstar.sources.scratch import shared_folder

T = TypeVar("T")

# Text is processed in slices of about this size, regardless of Spark's Arrow batch size.
SLICE_BYTES = 1 << 20

# Maximum size of a model file that can be broadcast to the executors.
MAX_MODEL_BYTES = 64 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The most recently built model in this worker process, keyed by builder and content hash.
_model_cache: dict[tuple, object] = {}


class WorkerModel(Generic[T]):
    """A model built from a file once per worker process and cached across tasks.

    The file is read on the driver and broadcast, so it need not exist on the executors.
    """

    def __init__(self, spark: SparkSession, path: str, build: Callable[[bytes], T]):
        if os.path.getsize(path) > MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large to broadcast.")
        content = Path(path).read_bytes()
        self._build = build
        self._key = (build, hashlib.sha256(content).digest())
        self._content = spark.sparkContext.broadcast(content)

    def get(self) -> T:
        """Return the model. Each process caches one model at a time to bound memory usage."""
        model = _model_cache.get(self._key)
        if model is None:
            _model_cache.clear()
            model = _model_cache[self._key] = self._build(self._content.value)
        return model


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def apply_text_udf(
    spark: SparkSession,
    text: ColumnLike,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Apply ``compute`` to slices of a text column in an Arrow UDF. Inputs are never null."""
    prepare_workers(spark)

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_size(texts):
                yield compute(texts[batch_slice])

    @arrow_udf(result_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _then_release(process_slices, batches)

    return text_udf(sanitize_utf8(text))


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that needs this package on the executors."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(partial(_then_release, compute), schema)


def sanitize_utf8(text: ColumnLike) -> Column:
    """Make text safe for Python: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def slice_by_size(values: pa.Array) -> list[slice]:
    """Slice a string or list array every ~``SLICE_BYTES`` bytes or items, keeping values whole."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in zip(starts, [*starts[1:], len(values)])]


def to_int_list_array(values: np.ndarray, lengths: Iterable[int]) -> pa.ListArray:
    """Build an ``array<int>`` column by splitting flat values into lists of the given lengths."""
    offsets = np.cumsum([0, *lengths])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values, pa.int32())
    )


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors and reduce the Arrow batch size.

    By default a task holds several off-heap copies of a batch of up to 64 MB. The smaller size
    persists for the session, but never overrides an explicitly configured value.
    """
    if _BATCH_BYTES_CONF_KEY not in spark.conf.getAll:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 4 * SLICE_BYTES)
    _ship_package(spark)


def _then_release(
    compute: Callable[[Iterator], Iterable], batches: Iterator
) -> Iterator:
    """Yield the results of ``compute``, then release unused Arrow memory to the OS."""
    yield from compute(batches)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _ship_package(spark: SparkSession) -> None:
    shipped = _shipped_files(spark.sparkContext)
    package = Path(__file__).resolve().parents[1]
    # A package imported from an archive was already submitted with the application.
    if shipped or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    folder = TemporaryFolder(spark, shared_folder(spark))
    zip_name = f"{package.name}-workers.zip"
    folder.create(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.qualified_path}/{zip_name}")
    shipped.append(zip_name)


@cache
def _shipped_files(context: SparkContext) -> list[str]:
    return []
