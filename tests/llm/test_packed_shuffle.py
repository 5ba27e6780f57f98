import numpy as np
import pyarrow as pa
import pytest

from plumbline.llm import packed_shuffle
from plumbline.llm.packed_shuffle import (
    PACKED_CELL_SCHEMA,
    PackedShuffle,
    pack_direct_cell,
    unpack_cells,
)
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(
    "fan_out", [4, 7, 100], ids=["two relays", "one relay", "no relay"]
)
def test_delivers_all_entries_unchanged_within_fan_out_limit(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(packed_shuffle, "FAN_OUT", fan_out)
    rng = np.random.default_rng(1)
    shuffle = PackedShuffle(47, 2, lambda entries: entries[0] % 47)
    batches = [
        np.stack([np.sort(rng.integers(0, 2**40, n)), rng.integers(-(2**63), 2**63, n)])
        for n in range(90)
    ]
    cells = [shuffle.send(entries, sender) for sender, entries in enumerate(batches)]
    assert max(map(len, cells)) <= fan_out

    def unpack_group(group: pa.Table) -> pa.Table:
        keys, values = unpack_cells(group, 2)
        return pa.table(
            {
                "node": np.full(len(keys), group["node"][0].as_py()),
                "key": keys,
                "value": values,
            }
        )

    cells_df = spark.createDataFrame(
        pa.concat_tables([*cells, pack_direct_cell(np.array([[5], [6]]), 60)]),
        PACKED_CELL_SCHEMA,
    )
    expected = [
        (60, 5, 6),
        *((key % 47, key, value) for key, value in np.hstack(batches).T.tolist()),
    ]
    assert collect_sorted_tuples(
        shuffle.delivered(cells_df).applyInArrow(
            unpack_group, "node long, key long, value long"
        )
    ) == sorted(expected)
