"""Write partitioned files without first sorting each task's rows by the partition column."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_OPEN_FILES = 64

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Reference count of blocks using the setting. Writes run concurrently, so only the last to finish may unset it.
_REF_COUNT_SETTING = "spark.tripmart.unsortedWrites"
_ref_count_lock = threading.Lock()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep one open file per partition within the block, so that they buffer only encoded rows.

    A task that writes more than ``MAX_OPEN_FILES`` partitions falls back to sorting its remaining rows. If the
    session already configures its own open file limit, it is left unchanged.
    """
    with _ref_count_lock:
        ref_count = int(spark.conf.get(_REF_COUNT_SETTING, "0"))
        owns_setting = (
            ref_count > 0 or spark.conf.get(_MAX_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(_MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
            spark.conf.set(_REF_COUNT_SETTING, ref_count + 1)
    try:
        yield
    finally:
        if owns_setting:
            _release_writer_settings(spark)


def _release_writer_settings(spark: SparkSession) -> None:
    with _ref_count_lock:
        if ref_count := int(spark.conf.get(_REF_COUNT_SETTING)) - 1:
            spark.conf.set(_REF_COUNT_SETTING, ref_count)
        else:
            spark.conf.unset(_REF_COUNT_SETTING)
            spark.conf.unset(_MAX_OPEN_FILES_SETTING)
