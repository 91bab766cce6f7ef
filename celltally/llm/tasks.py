"""Apply Python functions to Arrow batches with low, stable memory usage."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with small batches and release unused worker memory afterwards.

    Several copies of each batch are held off-heap, and text data quickly reaches Spark's 64 MB
    default. The batch size is only read at execution time, so it is set on the session unless
    already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, str(_BATCH_BYTES))

    def apply_and_release_memory(batches: Batches) -> Batches:
        # Arrow's default allocator retains freed memory where numpy and Python cannot reuse it.
        pa.set_memory_pool(pool := pa.system_memory_pool())
        yield from func(batches)
        pool.release_unused()

    return df.mapInArrow(apply_and_release_memory, schema)
