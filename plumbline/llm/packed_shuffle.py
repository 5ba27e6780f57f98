"""Packed shuffle for small integer entries that are too numerous for one Spark row each, such as one per word."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

# Maximum number of cells a sender splits its entries into.
FAN_OUT = 4_096
PACKED_CELL_SCHEMA = "node int, cell binary, direct boolean"


class PackedShuffle:
    """Routes each entry to one of `num_receivers` receivers.

    Entries are the columns of a 2-D array with `num_fields` rows, the first of which holds the key.

    A sender packs all its entries for one receiver into a single Spark row, called a cell. With very many receivers
    these cells would be nearly empty, so entries are routed through relays, each of which collects from many senders
    for a few receivers. This keeps cells full and group sizes bounded at any scale, at the cost of one extra shuffle
    per factor of `FAN_OUT`.
    """

    def __init__(
        self,
        num_receivers: int,
        num_fields: int,
        partitioner: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        num_hops = next(n for n in count(1) if FAN_OUT**n >= num_receivers)
        self.receivers = num_receivers
        self._height = num_fields
        self._receiver_of = partitioner
        self._spans = [
            math.ceil(num_receivers ** (1 / num_hops)) ** level
            for level in reversed(range(num_hops))
        ]

    def send(self, lines: np.ndarray, sender_id: int, hop: int = 0) -> pa.Table:
        """Pack entries, which must be sorted by key, into `PACKED_CELL_SCHEMA` rows."""
        span = self._spans[hop]
        node_ids = self._receiver_of(lines) // span * span + sender_id % span
        order = np.argsort(node_ids, kind="stable")
        return _pack_cells(lines.take(order, axis=1), node_ids[order], direct=False)

    def delivered(self, cells_df: DataFrame) -> GroupedData:
        """Route cells through any relays and group them by receiver. Afterwards, `node` holds the receiver id."""
        for hop in range(1, len(self._spans)):
            cells_df = self.grouped(cells_df, "node").applyInArrow(
                self._relay(hop), PACKED_CELL_SCHEMA
            )
        return self.grouped(cells_df, "node")

    def grouped(self, rows: DataFrame, receiver_col: str) -> GroupedData:
        """Group by receiver, assigning groups to partitions round-robin.

        The groups are few and large, so hash partitioning would cause skew.
        """
        num_partitions = min(
            self.receivers,
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        return rows.repartitionById(num_partitions, receiver_col).groupBy(receiver_col)

    def entries(self, group: pa.Table) -> np.ndarray:
        """Unpack the entries a node received, excluding direct cells."""
        return unpack_cells(group.filter(~pc.field("direct")), self._height)

    def _relay(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        def forward_cells(group: pa.Table) -> pa.Table:
            entries = self.entries(group)
            next_hop_cells = self.send(
                entries.take(np.argsort(entries[0]), axis=1),
                group["node"][0].as_py(),
                hop,
            )
            return append_direct_cells(next_hop_cells, group)

        return forward_cells


def pack_direct_cell(lines: np.ndarray, receiver_id: int) -> pa.Table:
    """Pack entries with any number of fields into a single cell that keeps its `node` through every shuffle."""
    return _pack_cells(lines, np.full(lines.shape[1], receiver_id), direct=True)


def append_direct_cells(cells: pa.Table, group: pa.Table) -> pa.Table:
    """Append the direct cells passing through `group` to `cells`."""
    return pa.concat_tables([cells, group.filter(group["direct"]).cast(cells.schema)])


def unpack_cells(group: pa.Table, num_fields: int) -> np.ndarray:
    """Decode all cells in `group` into one array with a column per entry."""
    cells = group["cell"].to_pylist()
    offsets = np.cumsum([0, *(int.from_bytes(cell[:4]) for cell in cells)])
    entries = np.zeros((num_fields, offsets[-1]), np.int64)
    for cell, start, end in zip(cells, offsets, offsets[1:]):
        cell_entries = entries[:, start:end]
        payload = np.frombuffer(cell, np.uint8, offset=4)
        byte_mask = (
            np.unpackbits(payload[8 * num_fields : 9 * num_fields])
            .view(bool)
            .reshape(num_fields, 8)
        )
        _byte_planes(cell_entries)[byte_mask] = payload[9 * num_fields :].reshape(
            -1, end - start
        )
        cell_entries += payload[: 8 * num_fields].view(np.int64)[:, None]
        np.cumsum(cell_entries[0], out=cell_entries[0])
    return entries


def _pack_cells(lines: np.ndarray, node_ids: np.ndarray, direct: bool) -> pa.Table:
    """Pack entries into one row per node. `node_ids` must be sorted.

    Keys are delta-encoded, and each field is stored in as few bytes as it needs.
    """
    node_starts = np.flatnonzero(np.diff(node_ids, prepend=-1))
    cells = []
    if len(node_ids):
        encoded = lines.copy()
        encoded[0, 1:] -= lines[0, :-1]
        encoded[0, node_starts] = lines[0, node_starts]
        min_values = encoded.min(axis=1, keepdims=True)
        encoded -= min_values
        byte_mask = (
            np.bitwise_or.reduce(encoded, axis=1, keepdims=True).view(np.uint8) > 0
        )
        header = min_values.tobytes() + np.packbits(byte_mask).tobytes()
        planes_by_node = np.split(
            _byte_planes(encoded)[byte_mask], node_starts[1:], axis=1
        )
        cells = [
            planes.shape[1].to_bytes(4) + header + planes.tobytes()
            for planes in planes_by_node
        ]
    columns = [
        node_ids[node_starts].astype(np.int32),
        pa.array(cells, pa.binary()),
        np.full(len(cells), direct),
    ]
    return pa.table(columns, ["node", "cell", "direct"])


def _byte_planes(lines: np.ndarray) -> np.ndarray:
    """Return a byte view of the array, indexed by (field, byte, entry)."""
    return lines[:, :, None].view(np.uint8).transpose(0, 2, 1)
