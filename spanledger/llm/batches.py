"""Helpers for running Python UDFs on Arrow batches in slices of bounded byte size, regardless of text length."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spanledger.operators.sizing import repartition_for_parallelism

SLICE_BYTES = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def prepare_for_python_udf(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for parallelism and cap the Arrow batch size, unless the session already configures it.

    Each batch is copied several times off-heap. At Spark's default size, document batches use over a gigabyte of
    off-heap memory per executor. The setting persists in the session and does not affect results.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return repartition_for_parallelism(df)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into slices that total less than ``limit``, excluding the first row of each.

    Empty input produces one empty slice.
    """
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield each size-bounded row slice with its texts as Python strings. Nulls become empty strings."""
    texts = texts.fill_null("")
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy()):
        yield row_slice, texts[row_slice].to_pylist()


def map_texts(
    func: Callable[[list[str]], object], return_type: pa.DataType, text: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It takes a list of texts and returns one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(chunk), return_type) for _, chunk in iter_text_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every filter on its result.
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(text)


def batch_by_size[Item](
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group items into batches, yielding each as soon as its total size reaches or exceeds ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch
