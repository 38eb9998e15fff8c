"""Elias-Fano encoding of sorted integers with random access (Elias, 1974; Fano, 1971).

Each value takes about 2 + log2(range / count) bits. Its low bits are stored verbatim. Its high bits plus
its index give the position of a set bit in a bit vector. A select query (finding the n-th set bit) scans
from the nearest preceding sample in a sparse index.
"""

import struct

import numpy as np

# Value count, first value, bit width of the low part, and byte length of the high part.
_HEADER_FORMAT = "<IqBI"
_ONES_PER_SAMPLE = 256
_SAMPLE_DTYPE = np.dtype("<u4")


def encode_ascending(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of 64-bit integers. Supports empty input and up to a billion values."""
    values = np.asarray(values, np.int64)
    count = len(values)
    if not count:
        return struct.pack(_HEADER_FORMAT, 0, 0, 0, 0)
    if (values[1:] < values[:-1]).any():
        raise ValueError("values must not decrease")
    offsets = (values - values[0]).view(np.uint64)
    low_width = max((int(offsets[-1]) // count).bit_length() - 1, 0)
    low = np.unpackbits(
        offsets.astype("<u8").view(np.uint8).reshape(count, 8),
        axis=1,
        bitorder="little",
    )
    set_bit_positions = (offsets >> np.uint64(low_width)).astype(np.int64) + np.arange(
        count
    )
    high = np.zeros(set_bit_positions[-1] + 1, bool)
    high[set_bit_positions] = True
    samples = set_bit_positions[::_ONES_PER_SAMPLE].astype(_SAMPLE_DTYPE)
    high_bytes, low_bytes = (
        np.packbits(bits, bitorder="little").tobytes()
        for bits in (high, low[:, :low_width])
    )
    return (
        struct.pack(_HEADER_FORMAT, count, values[0], low_width, len(high_bytes))
        + samples.tobytes()
        + high_bytes
        + low_bytes
    )


class EliasFanoReader:
    """Random-access reader for ``encode_ascending`` output. Decodes only between the samples enclosing a range."""

    def __init__(self, encoded: bytes):
        self._count, self._first, self._width, high_bytes = struct.unpack_from(
            _HEADER_FORMAT, encoded
        )
        sample_bytes = -(-self._count // _ONES_PER_SAMPLE) * _SAMPLE_DTYPE.itemsize
        body = np.frombuffer(encoded, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
        samples, self._high, self._low = np.split(
            body, [sample_bytes, sample_bytes + high_bytes]
        )
        self._samples = samples.view(_SAMPLE_DTYPE)

    def __len__(self) -> int:
        return self._count

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range ``[start, stop)``."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"{start}:{stop} is not within {self._count} values")
        if start == stop:
            return np.zeros(0, np.int64)
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        return (high << np.uint64(self._width) | self._low_parts(start, stop)).view(
            np.int64
        ) + self._first

    def _select(self, start: int, stop: int) -> np.ndarray:
        start_sample, skip = divmod(start, _ONES_PER_SAMPLE)
        end_sample = -(-stop // _ONES_PER_SAMPLE)
        start_bit = int(self._samples[start_sample])
        end_bit = (
            int(self._samples[end_sample])
            if end_sample < len(self._samples)
            else 8 * len(self._high)
        )
        return (
            start_bit
            + np.flatnonzero(_unpack_bits(self._high, start_bit, end_bit))[
                skip : skip + stop - start
            ]
        )

    def _low_parts(self, start: int, stop: int) -> np.ndarray:
        bits = np.zeros((stop - start, 64), np.uint8)
        low_bits = _unpack_bits(self._low, start * self._width, stop * self._width)
        bits[:, : self._width] = low_bits.reshape(stop - start, self._width)
        return np.packbits(bits, bitorder="little").view("<u8")


def _unpack_bits(packed: np.ndarray, begin: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[begin // 8 : -(-end // 8)], bitorder="little")[
        begin % 8 :
    ][: end - begin]
