"""Reading sorted rows group by group inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``key`` in tables that end where a group ends, and the places
    where their groups start, with the number of rows at the end."""

    def starts(keys: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.nonzero(keys[1:] != keys[:-1])[0] + 1, [len(keys)]])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        if batch.column(key)[-1] != waiting[0].column(key)[0]:
            table = pa.Table.from_batches(waiting)
            cuts = starts(table.column(key).to_numpy())
            yield table.slice(0, cuts[-2]), cuts[:-1]
            waiting = pa.concat_tables([table.slice(cuts[-2])]).combine_chunks().to_batches()
    if waiting:
        table = pa.Table.from_batches(waiting)
        yield table, starts(table.column(key).to_numpy())
