"""Utilities for operators that run Python code on Spark executors."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import SparkSession

from botsieve.folders import Folder
from botsieve.session import create_scratch_dir

PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors. Skipped when run from an archive, which ``--py-files`` ships."""
    if spark.sparkContext in _shipped_contexts or not PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, create_scratch_dir(spark, "library"))
    spark.sparkContext.addPyFile(
        folder.write_file(f"{PACKAGE_DIR.name}-sources.zip", zip_buffer.getvalue())
    )
    _shipped_contexts.add(spark.sparkContext)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by a numeric key so that all rows with the same key are in the same table."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start:
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.Table.from_batches(buffered)
