"""Store named numpy arrays in one file per shard, written by Spark and memory-mapped by workers.

Using Spark's built-in writer and readers means that any file system supported by Spark works, and that failed or
retried tasks leave no partial or duplicate output.
"""

import functools
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from airlens.session import new_scratch_path
from airlens.sources.files import Location

SHARD_CONTENT_SCHEMA = "shard int, content binary"
# Maximum number of memory-mapped files per worker: half of the Linux per-process limit.
MAPPED_FILES = 2**15

Arrays = Mapping[str, np.ndarray]


def serialize_arrays(arrays: Arrays, compression: str | None = None) -> bytes:
    """Serialize a shard's arrays as a single-row Arrow IPC stream. Omit ``compression`` for memory-mapped arrays."""
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=compression)
    ) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def deserialize_arrays(content: bytes | pa.NativeFile) -> Arrays:
    """Deserialize the output of :func:`serialize_arrays`, returning the arrays as views of ``content``."""
    batch = pa.ipc.open_stream(content).read_next_batch()
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


@dataclass(frozen=True)
class ShardFiles:
    """Shard files stored in ``folder``, totalling ``size`` bytes. Empty shards have no file."""

    folder: str
    size: int

    @staticmethod
    def write(*dfs: DataFrame, path: str | None = None) -> "ShardFiles":
        """Write ``SHARD_CONTENT_SCHEMA`` rows, at most one per shard, to a new ``path`` or the shared scratch folder.

        The last path component must be unique because executors store their local copies under that name.
        """
        spark = dfs[0].sparkSession
        folder = Location.at(spark, path or new_scratch_path(spark)).qualified()
        # The text writer copies string bytes verbatim. Its trailing newline falls after the end of the Arrow stream.
        for df in dfs:
            text_df = df.select("shard", col("content").cast("string"))
            text_df.write.mode("append").partitionBy("shard").text(
                folder.uri, compression="none"
            )
        return ShardFiles(folder.uri, folder.size())

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the shard files into a DataFrame with ``SHARD_CONTENT_SCHEMA``."""
        schema = "path string, modificationTime timestamp, length long, content binary"
        files_df = (
            spark.read.format("binaryFile")
            .schema(schema)
            .load(self.folder, recursiveFileLookup=True)
        )
        return files_df.select(
            regexp_extract("path", r"/shard=(\d+)/[^/]+$", 1)
            .cast("int")
            .alias("shard"),
            "content",
        )

    def share(self, spark: SparkSession) -> None:
        """Distribute the files for :meth:`mapped`. Each executor downloads a copy unless the folder is mounted."""
        if not self.is_mounted:
            spark.sparkContext.addFile(self.folder, recursive=True)

    def mapped(self, shard: int) -> Arrays | None:
        """Memory-map a shard's arrays. Pages are loaded on demand and shared by all workers on the same host."""
        if self.is_mounted:
            return _memory_map_shard(self.folder.removeprefix("file:"), shard)
        return _memory_map_shard(SparkFiles.get(self.folder.rpartition("/")[2]), shard)

    @property
    def is_mounted(self) -> bool:
        return urlsplit(self.folder).scheme == "file"


@functools.lru_cache(MAPPED_FILES)
def _memory_map_shard(folder: str, shard: int) -> Arrays | None:
    if not Path(folder).is_dir():
        raise FileNotFoundError(f"This executor cannot see {folder}")
    for path in Path(folder, f"shard={shard}").glob("part-*"):
        with pa.memory_map(str(path)) as file:
            return deserialize_arrays(file)
    return None
