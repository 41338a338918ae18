"""SHA-256 of long ordered lists, fed through the hash piece by piece."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_sha256(pieces: DataFrame, key: str, order: list[str], piece: str, separator: str) -> DataFrame:
    """``key`` and ``sha256`` of its pieces in order, joined by the separator.

    A key's pieces pass through one task as a sorted stream, as the hash needs them one after the other, but
    are never held together. Null pieces count as empty.
    """
    rows = pieces.select(F.col(key).alias("key"), F.coalesce(piece, F.lit("")).alias("piece"), *order)
    rows = rows.repartition("key").sortWithinPartitions("key", *order).select("key", "piece")
    between = separator.encode()

    def run(batches):
        kind, current, state = pa.string(), None, None
        for batch in batches:
            kind, keys, done = batch.column(0).type, batch.column(0).to_pylist(), []
            for k, text in zip(keys, batch.column(1)):
                if state is None or k != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = k, hashlib.sha256()
                else:
                    state.update(between)
                state.update(text.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())],
                                             ["key", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])], ["key", "sha256"])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, sha256 string").withColumnRenamed("key", key)
