"""Distributed lookups in hash arrays that are too large for a worker to memory-map in full.

Texts are grouped into batches. Each batch's hashes are shuffled to per-shard tasks, which receive only their own
files, and the results are shuffled back by batch. A task holds at most one shard or one batch's results (its excerpt).
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from airlens.llm import workers
from airlens.llm.hash_arrays import HashArrays, Lookup, Shard
from airlens.llm.shard_files import deserialize_arrays
from airlens.session import written_out

_LOOKUP_REQUEST_SCHEMA = "batch long, name string, hash long, shard int"
_LOOKUP_RESULT_SCHEMA = "batch long, name string, hash long, counts array<long>"


@dataclass(frozen=True)
class Excerpts:
    """Batches of texts and the ``entries`` fetched from ``arrays`` for each batch so far."""

    texts: DataFrame
    arrays: HashArrays
    entries: DataFrame

    @staticmethod
    def of(texts: DataFrame, arrays: HashArrays) -> "Excerpts":
        """Split ``texts`` into batches. It must be materialized and have ``text`` and a unique ``serial`` column."""
        total_size = texts.selectExpr(
            "count(*) + coalesce(sum(octet_length(text)), 0)"
        ).first()[0]
        batch_id = pmod(
            xxhash64("serial"), max(1, math.ceil(total_size / workers.SLICE_SIZE))
        )
        return Excerpts(
            texts.withColumn("batch", batch_id),
            arrays,
            texts.sparkSession.createDataFrame([], _LOOKUP_RESULT_SCHEMA),
        )

    def fetch(
        self,
        tables: Sequence[str],
        get_hashes: Callable[[pa.Array, Lookup], Iterable[np.ndarray]],
    ) -> "Excerpts":
        """Return a copy that adds the entries ``get_hashes`` requests from each of ``tables`` for each batch."""
        arrays = self.arrays

        def build_requests(batch: pa.Table, lookup: Lookup) -> pa.Table:
            def build_table_requests(table: str, hashes: np.ndarray) -> pa.Table:
                routing_columns = {
                    "batch": pa.repeat(batch["batch"][0], len(hashes)),
                    "name": pa.repeat(table, len(hashes)),
                }
                return pa.table(
                    {
                        **routing_columns,
                        "hash": hashes.view(np.int64),
                        "shard": arrays.homes(hashes).astype("i4"),
                    }
                )

            hashes_by_table = zip(
                tables, get_hashes(batch["text"].combine_chunks(), lookup), strict=True
            )
            return pa.concat_tables(
                build_table_requests(table, np.unique(hashes))
                for table, hashes in hashes_by_table
            )

        def resolve_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = {}
            for batch in batches:
                for file in batch.filter(batch["content"].is_valid()).to_pylist():
                    shards[file["name"]] = Shard.of(deserialize_arrays(file["content"]))
                requests = batch.select(["batch", "name", "hash"]).drop_null()
                for table in requests["name"].unique().to_pylist():
                    table_requests = requests.filter(pc.equal(requests["name"], table))
                    counts = np.zeros(
                        (len(table_requests), arrays.tables[table].width), np.int64
                    )
                    if table in shards:
                        counts[:] = (
                            shards[table]
                            .find(table_requests["hash"].to_numpy().view(np.uint64))
                            .T
                        )
                    offsets = np.arange(len(table_requests) + 1) * counts.shape[1]
                    yield table_requests.append_column(
                        "counts", pa.ListArray.from_arrays(offsets, counts.ravel())
                    )

        shard_inputs = self.apply(build_requests, _LOOKUP_REQUEST_SCHEMA)
        for table in tables:
            files = (
                arrays.files(table)
                .read(shard_inputs.sparkSession)
                .withColumn("name", lit(table))
            )
            shard_inputs = shard_inputs.unionByName(files, allowMissingColumns=True)
        # File rows have a null batch and sort first, so shards are loaded before the requests are streamed.
        by_shard = shard_inputs.repartitionById(
            arrays.shards, "shard"
        ).sortWithinPartitions("batch")
        results = by_shard.mapInArrow(resolve_requests, _LOOKUP_RESULT_SCHEMA)
        return replace(self, entries=self.entries.union(written_out(results)))

    def apply(
        self, compute: Callable[[pa.Table, Lookup], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``compute`` with each batch and a lookup function over the entries fetched for that batch."""

        def process_batch(batch: pa.Table, entries: pa.Table) -> pa.Table:
            def lookup(table: str, hashes: np.ndarray) -> np.ndarray:
                table_entries = entries.filter(
                    pc.equal(entries["name"], table)
                ).sort_by("hash")
                counts = (
                    pc.list_flatten(table_entries["counts"])
                    .to_numpy()
                    .reshape(len(table_entries), -1)
                )
                return counts[
                    np.searchsorted(
                        table_entries["hash"].to_numpy(), hashes.view(np.int64)
                    )
                ].T.astype(np.uint64)

            return compute(batch, lookup)

        return (
            self.texts.groupBy("batch")
            .cogroup(self.entries.groupBy("batch"))
            .applyInArrow(process_batch, schema)
        )
