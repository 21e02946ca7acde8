"""Stream VByte (Lemire, Kurz and Rupp, 2018): encodes 32-bit integers in one to four bytes each.

Each control byte holds the lengths of four integers, two bits each, least significant bits first.
Control bytes are stored separately from the little-endian data bytes. Each row is zero-padded to a
multiple of four integers so that it can be decoded independently.
"""

import numpy as np

from tallydesk.llm.ragged import Ragged, lengths_to_offsets

GROUP_SIZE = 4

_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE) & 3) + 1
# Lookup tables by control byte: the data byte count, and which of the group's 16 bytes are stored.
_DATA_BYTES = _LENGTHS.sum(axis=1)
_IS_STORED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, -1)


def control_lengths(counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes for rows of ``counts`` integers."""
    return -(-counts // GROUP_SIZE)


def encode(rows: Ragged) -> tuple[Ragged, Ragged]:
    """Encode each row into control bytes and data bytes."""
    rows = rows.padded(-rows.lengths % GROUP_SIZE, 0)
    values = rows.values.astype("<u4", copy=False)
    group_offsets = rows.offsets // GROUP_SIZE
    length_codes = sum(
        (values >= 256**size).view(np.uint8) for size in (1, 2, 3)
    ).reshape(-1, GROUP_SIZE)
    control = sum(length_codes[:, slot] << 2 * slot for slot in range(GROUP_SIZE))
    data = values.view(np.uint8)[_IS_STORED.take(control, axis=0).ravel()]
    return Ragged(control, group_offsets), Ragged(
        data, lengths_to_offsets(_DATA_BYTES.take(control))[group_offsets]
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> Ragged:
    """Decode consecutive rows of ``counts`` integers from their control bytes and data bytes."""
    decoded = np.zeros(4 * GROUP_SIZE * len(control), dtype=np.uint8)
    decoded[_IS_STORED.take(control, axis=0).ravel()] = data
    return Ragged(
        decoded.view("<u4"), GROUP_SIZE * lengths_to_offsets(control_lengths(counts))
    ).trimmed(counts)
