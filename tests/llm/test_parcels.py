import numpy as np
import pytest

from remitscope.llm.parcels import pack, unpack

NESTED_DTYPE = [
    ("id", "i8"),
    ("flag", "u1"),
    ("content", [("size", "u1"), ("bytes", "u1", 5)]),
]


@pytest.mark.parametrize("kind", [np.dtype("u8"), np.dtype(NESTED_DTYPE)])
@pytest.mark.parametrize("sizes", [[], [1], [127, 128, 0, 68, 69, 5000]])
def test_pack_unpack_round_trips_with_and_without_compression(kind, sizes):
    rng = np.random.default_rng(0)
    records = np.frombuffer(rng.bytes(sum(sizes) * kind.itemsize), kind)
    destinations = rng.permutation(np.repeat(np.arange(len(sizes)), sizes))
    packed = pack(records, destinations, sender=7)
    unpacked, senders = unpack(packed, kind)
    assert packed["records"].to_pylist() == list(filter(None, sizes))
    assert unpacked.tobytes() == records[destinations.argsort(kind="stable")].tobytes()
    assert senders.tolist() == [7] * len(records)
