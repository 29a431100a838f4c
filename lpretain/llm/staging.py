"""Tables written once to shared storage for several later steps, and sorted batches cut between groups."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lpretain.sources.tables import checkpoint_root


def fresh_path(df: DataFrame, label: str) -> str:
    """A path under the session's ``spark.checkpoint.dir`` that nothing else uses."""
    return f"{checkpoint_root(df.sparkSession)}/lpretain/{label}-{uuid.uuid4().hex}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet and read back.

    The plan behind it runs once.  Later steps read only the columns they
    need, and a lost executor costs a reread instead of a recomputation.
    """
    path = fresh_path(df, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by a long `key` so that no group is split.

    Yields tables with the bounds of their groups (one more than groups).
    """

    def bounds(table: pa.Table) -> np.ndarray:
        keys = table[key].to_numpy()
        return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(key))
        if held and column[-1] == held[-1].column(held[-1].schema.get_field_index(key))[-1]:
            held.append(batch)  # still the same group
            continue
        table = pa.Table.from_batches([*held, batch])
        found = bounds(table)
        if len(found) > 2:
            yield table.slice(0, found[-2]), found[:-1]
        held = table.slice(found[-2]).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, bounds(table)
