"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): encodes 32-bit integers in 1 to 4 bytes each.

Byte lengths are stored in a separate control stream. Each control byte packs four 2-bit length
codes, least significant bits first, which allows branchless decoding by table lookup.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Maps each control byte to a mask of which of its four little-endian values' 16 bytes are stored.
_STORED_BYTE_MASK = np.arange(4) <= (
    np.arange(256)[:, None, None] >> _SHIFTS[:, None] & 3
)


def control_size(count: int) -> int:
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and the data bytes of unsigned 32-bit ``values``."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros((control_size(len(values)), 4), np.uint8)
    for bits in (8, 16, 24):
        length_codes.ravel()[: len(values)] += values >= 1 << bits
    control = sum(length_codes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    return (
        control.tobytes(),
        values.view(np.uint8)[_stored(control, len(values))].tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values. Raise ValueError if the stream lengths are inconsistent."""
    byte_indices = _stored(np.frombuffer(control, np.uint8), count)
    if len(control) != control_size(count) or len(data) != len(byte_indices):
        raise ValueError("the control bytes do not describe this data")
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[byte_indices] = np.frombuffer(data, np.uint8)
    return values


def _stored(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASK.take(control, axis=0).ravel()[: 4 * count])
