"""Build the trie nodes for one shard of conversations from a padded matrix of turn ids.

After a lexicographic sort, the rows under any node are contiguous. A row starts a new node at the first column where
it differs from the previous row and at every later column. One ``reduceat`` per column and metric then aggregates all
nodes at that depth.

Only nodes on the path of the shard's first or last row can span shards. These *open* nodes emit their ``prefix`` as a
merge key and are excluded from child, leaf and saved-token counts until they are merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from showtally.llm.arrays import flatten_bytes, list_array

# Size in bytes of the hash that identifies a turn, or a path's stem (the earlier turns, stored as its first element).
ID_BYTES = 16

# Metrics aggregated bottom-up: a node's child count, and the leaf count and saved tokens of its subtree.
SUM_COLUMNS = ("n_children", "n_leaves", "saved_tokens")

# ``step`` is the number of turns after the stem, and ``ends`` lists the conversations that end at the node.
NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            [
                "conv_id",
                "band",
                "step",
                "parent_conv_id",
                "n_convs",
                "size",
                *SUM_COLUMNS,
            ],
            pa.int64(),
        ),
        "goes_on": pa.bool_(),
        "ends": pa.string(),
        "prefix": pa.binary(),
        "open_parent": pa.bool_(),
    }
)


def build_shard_nodes(segments: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield a shard's trie nodes as ``NODE_SCHEMA`` batches, deepest first.

    Each row of ``segments`` has a ``conv_id``, a ``band``, a ``path`` of hashes, the turn ``sizes``, a flag for whether
    the conversation ``continues`` past the segment, and the ``SUM_COLUMNS`` carried over from that continuation.
    """
    turn_ids, sizes = _build_padded_matrices(segments)
    order = np.lexsort((segments["conv_id"].to_numpy(), *turn_ids.T[::-1]))
    segments, turn_ids, sizes = (
        segments.drop_columns("sizes").take(order),
        turn_ids[order],
        sizes[order],
    )
    is_node_start = np.ones(turn_ids.shape, bool)
    is_node_start[1:] = np.logical_or.accumulate(turn_ids[1:] != turn_ids[:-1], axis=1)

    conv_ids, bands, continues = (
        segments[name].to_numpy() for name in ("conv_id", "band", "continues")
    )
    paths = segments["path"].combine_chunks()
    last_steps = np.count_nonzero(turn_ids, axis=1) - 1
    # Each closed node's metrics are added to its first row, so summing a node's rows gives its subtree total.
    carried_children, leaf_counts, saved_tokens = (
        segments[name].to_numpy().copy() for name in SUM_COLUMNS
    )
    is_child_start = np.zeros(len(segments), bool)
    for step in reversed(range(turn_ids.shape[1])):
        node_starts = np.flatnonzero(is_node_start[:, step])
        parent_starts = np.flatnonzero(is_node_start[:, max(step - 1, 0)])
        parent_idx = np.searchsorted(parent_starts, node_starts, "right") - 1
        is_terminal = (last_steps == step) & ~continues
        n_convs = np.diff(node_starts, append=len(segments))
        n_terminal = np.add.reduceat(is_terminal, node_starts)
        is_valid = turn_ids[node_starts, step] > 0
        is_open = (node_starts == 0) | (node_starts == node_starts[-1])
        is_closed = is_valid & ~is_open
        leaf_counts[node_starts[is_closed]] += (n_terminal == n_convs)[is_closed]
        saved_tokens[node_starts[is_closed]] += (
            (n_convs - 1) * sizes[node_starts, step]
        )[is_closed]
        columns = {
            "conv_id": np.minimum.reduceat(conv_ids, node_starts),
            "band": bands[node_starts],
            "step": np.full(len(node_starts), step),
            "parent_conv_id": np.ma.array(
                np.minimum.reduceat(conv_ids, parent_starts)[parent_idx], mask=step == 0
            ),
            "n_convs": n_convs,
            "size": sizes[node_starts, step],
            "n_children": np.add.reduceat(
                is_child_start + carried_children * (last_steps == step), node_starts
            ),
            "n_leaves": np.add.reduceat(leaf_counts, node_starts),
            "saved_tokens": np.add.reduceat(saved_tokens, node_starts),
            "goes_on": n_terminal < n_convs,
            "ends": pc.binary_join(
                list_array(
                    n_terminal, pa.array(conv_ids[is_terminal]).cast(pa.string())
                ),
                ",",
            ),
            "prefix": pc.binary_slice(
                paths.take(pa.array(node_starts, mask=~is_open)),
                0,
                ID_BYTES * (step + 1),
            ),
            "open_parent": ((parent_idx == 0) | (parent_idx == len(parent_starts) - 1))
            & (step > 0),
        }
        yield pa.record_batch(columns, NODE_SCHEMA).filter(is_valid)
        is_child_start[:] = False
        is_child_start[node_starts[is_closed]] = True


def _build_padded_matrices(segments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded matrices of 1-based turn ids and turn sizes, with one row per path. The stem has size 0."""
    data, offsets = flatten_bytes(segments["path"])
    hashes = pa.Array.from_buffers(
        pa.binary(ID_BYTES), len(data) // ID_BYTES, [None, pa.py_buffer(data)]
    )
    lengths = np.diff(offsets) // ID_BYTES
    valid_mask = np.arange(lengths.max()) < lengths[:, None]
    turn_ids = np.zeros(valid_mask.shape, np.int32)
    sizes = np.zeros(valid_mask.shape, np.int64)
    # Ids and shards both follow the hashes' byte order, so the first and last sorted rows are the shard boundaries.
    turn_ids[valid_mask] = pc.rank(hashes, tiebreaker="dense").to_numpy()
    sizes[:, 1:][valid_mask[:, 1:]] = pc.list_flatten(segments["sizes"]).to_numpy()
    return turn_ids, sizes
