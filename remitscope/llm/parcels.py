"""Batch billions of small records into one row per sender and destination for shuffling."""

import numpy as np
import pyarrow as pa

from remitscope.llm.texts import change_mask

PARCEL_SCHEMA = "destination int, sender int, records int, content binary"

# Smaller payloads gain too little from compression.
_MIN_COMPRESSION_BYTES = 1024


def pack(records: np.ndarray, destinations: np.ndarray, sender: int) -> pa.Table:
    """Serialize fixed-width ``records`` into one row per destination."""
    order = destinations.argsort(kind="stable")
    records, destinations = records[order], destinations[order]
    starts = np.flatnonzero(change_mask(destinations))
    counts = np.diff(starts, append=len(records))
    codec = pa.Codec("zstd", 2)
    payloads = [
        _serialize_records(records[start : start + size], codec)
        for start, size in zip(starts, counts)
    ]
    return pa.table(
        {
            "destination": destinations[starts].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "records": counts.astype(np.int32),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def unpack(parcels: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize ``parcels`` and return the records and the sender of each record."""
    counts = parcels["records"].to_numpy()
    codec = pa.Codec("zstd")
    buffer = bytearray()
    for count, payload in zip(counts.tolist(), parcels["content"].to_pylist()):
        buffer += _deserialize_records(payload, count, dtype, codec)
    return np.frombuffer(buffer, dtype), np.repeat(parcels["sender"].to_numpy(), counts)


def _field_arrays(records: np.ndarray) -> list[np.ndarray]:
    return [records[name] for name in records.dtype.names or ()] or [records]


def _serialize_records(records: np.ndarray, codec: pa.Codec) -> bytes:
    """Serialize records; large payloads are columnar, which compresses better and faster."""
    if records.nbytes < _MIN_COMPRESSION_BYTES:
        return records.tobytes()
    return codec.compress(
        b"".join(field.tobytes() for field in _field_arrays(records)), asbytes=True
    )


def _deserialize_records(
    payload: bytes, count: int, dtype: np.dtype, codec: pa.Codec
) -> bytes:
    if count * dtype.itemsize < _MIN_COMPRESSION_BYTES:
        return payload
    records, offset = np.empty(count, dtype), 0
    payload = codec.decompress(payload, records.nbytes)
    for field in _field_arrays(records):
        field[:] = np.frombuffer(payload, field.dtype, count, offset)
        offset += field.nbytes
    return records.tobytes()
