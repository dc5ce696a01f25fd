"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) for sorted integers.

The encoding is a header, then every delta's remainder in binary, then every delta's quotient in
unary. Storing the two sections separately adds no bits and allows vectorised decoding of both.
"""

import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode_sorted(values: np.ndarray) -> bytes:
    """Encode a non-empty array of ascending, non-negative integers.

    Uses about log2(mean delta) + 1.5 bits per value.
    """
    deltas = np.diff(values, prepend=0)
    bit_width = max(int(values[-1] // len(values)).bit_length() - 1, 0)
    remainders = (deltas[:, None] >> np.arange(bit_width) & 1).astype(np.uint8)
    stop_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return (
        struct.pack(_HEADER_FORMAT, len(values), bit_width)
        + np.packbits(bits).tobytes()
    )


def decode_sorted(encoded: bytes) -> np.ndarray:
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
