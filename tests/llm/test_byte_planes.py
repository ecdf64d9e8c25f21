"""Test that record compression is lossless and stores small integers compactly."""

import numpy as np
import pytest

from tillflow.llm.byte_planes import compress_records, decompress_records

RECORD_DTYPE = np.dtype(
    [("whole", np.int32), ("real", np.float32), ("many", np.int16, 16)]
)


@pytest.mark.parametrize("count", [0, 1, 2, 20_000])
def test_random_records_round_trip(count):
    raw_bytes = np.random.default_rng(count).bytes(count * RECORD_DTYPE.itemsize)
    assert (
        decompress_records(
            compress_records(np.frombuffer(raw_bytes, RECORD_DTYPE)), RECORD_DTYPE
        ).tobytes()
        == raw_bytes
    )


def test_small_signed_integers_compress_to_under_one_byte_each():
    records = np.zeros(1000, RECORD_DTYPE)
    records["many"] = np.random.default_rng(0).integers(-16, 16, records["many"].shape)
    assert len(compress_records(records)) < records["many"].size
