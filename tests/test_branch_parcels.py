"""Tests for packing rows before they are shuffled to the tasks that grow their subtrees."""

import numpy as np
import pyarrow as pa

from kerbline.learning import branches
from kerbline.learning.arrays import matrix_to_list_column


def test_packs_rows_into_one_shuffle_value_per_subtree():
    row_ids = np.arange(90)
    subtree_ids = (row_ids % 3).astype(np.int32)
    keys = {
        "tree": 0 * subtree_ids,
        "start": row_ids % 3,
        "depth": subtree_ids,
        "lot": subtree_ids,
    }
    bins = matrix_to_list_column(np.uint8([row_ids, row_ids + 150]))
    batch = {
        **keys,
        "ticket": row_ids,
        "weight": np.ones(90),
        "total": row_ids / 2,
        "bins": bins,
    }
    [packed_batch] = branches._pack_rows_by_subtree(
        [pa.record_batch(batch), pa.record_batch(batch)[:0]]
    )
    assert packed_batch["start"].to_pylist() == [0, 1, 2]
    for start, payload in enumerate(packed_batch["rows"].to_pylist()):
        rows = np.frombuffer(payload, branches._packed_row_dtype(2))
        assert rows["total"].tolist() == (row_ids[start::3] / 2).tolist()
        assert rows["bins"].tolist() == [
            [row_id, row_id + 150] for row_id in row_ids[start::3]
        ]
