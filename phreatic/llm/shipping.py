"""Distribute shared data to executors: broadcast a bounded in-memory object, or ship a table of any size as files."""

import os
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast, SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from phreatic.sources.files import materialize

_BATCH_ROWS = 1 << 16


@dataclass(frozen=True)
class _PickledByValue:
    """Wrapper that unpickles to ``value``, even where the value's class is not importable."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object using cloudpickle. A standard broadcast would require this package on every executor."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


@dataclass(frozen=True)
class DistributedTable:
    """A table's ordered Parquet files. Spark fetches them once per executor, including executors added later."""

    files: list[str]

    def batches(
        self, batch_size: int = _BATCH_ROWS, columns: list[str] | None = None
    ) -> Iterator[pa.RecordBatch]:
        for name in self.files:
            yield from pq.ParquetFile(SparkFiles.get(name)).iter_batches(
                batch_size, columns=columns, use_threads=False
            )

    def mapped(self, column: str, dtype: type) -> np.ndarray:
        """Memory-map a numeric column. Tasks on the same executor share it, and pages are loaded on demand."""
        column_path = Path(SparkFiles.get(f"{self.files[0]}.{column}"))
        if not column_path.exists():
            temp_path = Path(f"{column_path}.{os.getpid()}")
            with temp_path.open("wb") as file:
                for batch in self.batches(columns=[column]):
                    file.write(batch[0].to_numpy())
            temp_path.replace(column_path)
        return np.asarray(np.memmap(column_path, dtype, "r"))


def distribute_table(df: DataFrame) -> DistributedTable:
    """Materialize ``df`` as files for executors to fetch, in partition order, without collecting any rows."""
    paths = sorted(
        materialize(df).inputFiles(),
        key=lambda path: (int(Path(path).name.split("-")[1]), path),
    )
    for path in paths:
        df.sparkSession.sparkContext.addFile(path)
    return DistributedTable([Path(path).name for path in paths])
