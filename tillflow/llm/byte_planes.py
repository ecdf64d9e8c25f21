"""Lossless compression for records of mostly small numbers.

Each field is split into byte planes (byte shuffling): the lowest byte of every value, then the next
byte, and so on. The high-order planes are nearly constant and compress well with entropy coding,
which Spark's default codecs lack.
"""

import numpy as np
import pyarrow as pa

_CODEC = pa.Codec("zstd", 1)
_COUNT_BYTES = 4

# Bias added with wraparound so small positive and negative values share their high-order bytes.
_SHIFT = 128


def compress_records(records: np.ndarray) -> bytes:
    """Compress a structured array; ``decompress_records`` restores it bit for bit."""
    planes = []
    for name in records.dtype.names:
        width = records[name].itemsize
        biased_values = records[name].view(f"u{width}") + _SHIFT
        planes.extend(
            plane.copy() for plane in biased_values.view(np.uint8).reshape(-1, width).T
        )
    return len(records).to_bytes(_COUNT_BYTES) + _CODEC.compress(
        b"".join(planes), asbytes=True
    )


def decompress_records(data: bytes, dtype: np.dtype) -> np.ndarray:
    """Restore a structured array from the output of ``compress_records``."""
    records = np.empty(int.from_bytes(data[:_COUNT_BYTES]), dtype)
    remaining = np.frombuffer(
        _CODEC.decompress(data[_COUNT_BYTES:], records.nbytes), np.uint8
    )
    for name in dtype.names:
        field = records[name].view(f"u{records[name].itemsize}")
        planes = remaining[: field.nbytes]
        remaining = remaining[field.nbytes :]
        biased_values = np.stack(
            planes.reshape(field.itemsize, field.size), axis=1
        ).view(field.dtype)
        field[...] = biased_values.reshape(field.shape) - _SHIFT
    return records
