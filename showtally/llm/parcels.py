"""Shuffle small integer records as compressed messages when there are too many to shuffle one row per record.

With very many senders and destination addresses, the message for each pair would hold a single record. In that case
senders and addresses are both grouped, and messages take a two-stage shuffle through one relay per pair of groups.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from showtally.llm.arrays import run_start_mask

_MESSAGE_SCHEMA = pa.schema(
    {"address": pa.int64(), "sender": pa.int64(), "packed": pa.binary()}
)

MESSAGE_TYPE = from_arrow_schema(_MESSAGE_SCHEMA)


class ShuffleRouter:
    """Route records from ``count`` senders to ``count`` addresses, in a single shuffle if ``count <= fan_out``.

    Each field is truncated to its lower 32 bits. The first field is delta-encoded, so it compresses best when it is
    mostly increasing.
    """

    def __init__(self, count: int, fan_out: int):
        self.count = count
        self._district = 1 if count <= fan_out else math.isqrt(count)

    def send(self, sender: int, addresses: np.ndarray, *fields: np.ndarray) -> pa.Table:
        """Pack one sender's records into messages."""
        if self._district == 1:
            return _build_messages(sender, addresses, fields)
        return _build_messages(
            sender, addresses // self._district, [*fields, addresses]
        )

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Group the messages by their final address, relaying them first if needed."""

        def relay(incoming: pa.Table) -> pa.Table:
            *fields, addresses = unpack_messages(incoming)
            return _build_messages(incoming["district"][0].as_py(), addresses, fields)

        if self._district > 1:
            with_sender_group = messages.withColumn(
                "district", F.floor(F.col("sender") / self._district)
            )
            messages = with_sender_group.groupBy("address", "district").applyInArrow(
                relay, MESSAGE_TYPE
            )
        return messages.groupBy("address")


def unpack_messages(messages: pa.Table) -> np.ndarray:
    """Decode messages into an array with one row per field, with records ordered by sender and then as sent."""
    records = []
    for packed in messages.sort_by("sender")["packed"].to_pylist():
        byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
            packed[0], 4, -1
        )
        fields = byte_planes.transpose(0, 2, 1).copy().view("<u4")[:, :, 0]
        np.cumsum(fields[0], dtype=fields.dtype, out=fields[0])
        records.append(fields)
    return np.concatenate(records, axis=1, dtype=np.int64)


def _build_messages(
    sender: int, addresses: np.ndarray, fields: list[np.ndarray]
) -> pa.Table:
    records = np.stack([field.astype("<u4") for field in fields])
    messages = [
        dict(
            address=dest, sender=sender, packed=_pack_fields(records.take(idx, axis=1))
        )
        for dest, idx in _group_indices(addresses)
    ]
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def _pack_fields(fields: np.ndarray) -> bytes:
    """Serialize the fields as a one-byte field count followed by their byte-shuffled, zstd-compressed values."""
    fields[0, 1:] = np.diff(fields[0])
    byte_planes = fields.view(np.uint8).reshape(len(fields), -1, 4).transpose(0, 2, 1)
    return bytes([len(fields)]) + zstandard.compress(byte_planes.tobytes(), 1)


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the sorted indices at which it occurs."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return zip(keys[order[run_starts]].tolist(), np.split(order, run_starts[1:]))
