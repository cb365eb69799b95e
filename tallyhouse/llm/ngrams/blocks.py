"""Pack integer records into columnar blocks, with one Spark row per destination.

Storing each n-gram as its own row would take several times the space of the source text. Within a
block, uint8 columns are stored as raw bytes and all others are varint-encoded. A column is
compressed only if it is long enough to benefit.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tallyhouse.llm.batches import Batches, to_list_array, find_run_starts, runs

# One row per block: its destination, record count and encoded columns.
BLOCK_SCHEMA = "destination bigint, size bigint, columns array<binary>"

# Bit flags in the header byte of a packed column.
_COMPRESSED, _BYTES = 1, 2
_MIN_COMPRESSION_LENGTH = 256


def pack_blocks(destinations: np.ndarray, columns: Sequence[np.ndarray]) -> list:
    """Pack the records in ``columns`` into blocks. Records must be sorted by ``destinations``."""
    starts = find_run_starts(destinations)
    compress = zstandard.ZstdCompressor(level=1).compress
    packed = np.empty((len(starts), len(columns)), object)
    for column_idx, column in enumerate(columns):
        encoding = _BYTES if column.dtype == np.uint8 else 0
        raw_header = bytes([encoding])
        zstd_header = bytes([encoding | _COMPRESSED])
        data, offsets = (
            (column.tobytes(), starts) if encoding else _write_varints(column, starts)
        )
        for block_idx, (start, end) in enumerate(
            pairwise([*offsets.tolist(), len(data)])
        ):
            payload = data[start:end]
            is_short = end - start < _MIN_COMPRESSION_LENGTH
            packed[block_idx, column_idx] = (
                raw_header + payload if is_short else zstd_header + compress(payload)
            )
    values = to_list_array(
        pa.array(packed.ravel(), pa.binary()), [len(columns)] * len(starts)
    )
    return [destinations[starts], np.diff(starts, append=len(destinations)), values]


def unpack_blocks(blocks: pa.RecordBatch) -> list[np.ndarray]:
    """Decode all records in ``blocks`` into one array per column."""
    decompress = zstandard.ZstdDecompressor().decompress
    packed = (
        blocks["columns"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(blocks), -1)
    )

    def decode_column(chunks: np.ndarray) -> np.ndarray:
        payload = b"".join(
            decompress(c[1:]) if c[0] & _COMPRESSED else c[1:] for c in chunks
        )
        data = np.frombuffer(payload, np.uint8)
        return data if chunks[0][0] & _BYTES else _read_varints(data)

    return list(map(decode_column, packed.T))


def rebatch_blocks(blocks: Batches, records_per_batch: int) -> Iterator[pa.RecordBatch]:
    """Regroup ``blocks`` into batches of about ``records_per_batch`` records."""
    buffer, num_buffered = [], 0
    for batch in blocks:
        sizes = batch["size"].to_numpy()
        for run in runs((num_buffered + np.cumsum(sizes) - sizes) // records_per_batch):
            buffer.append(batch[run])
            num_buffered += sizes[run].sum()
            if num_buffered >= records_per_batch:
                yield pa.concat_batches(buffer)
                buffer = []
                num_buffered = num_buffered % records_per_batch
    if buffer:
        yield pa.concat_batches(buffer)


def _write_varints(values: np.ndarray, starts: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Encode ``values`` as LEB128 varints; return the data and the byte offsets of ``starts``."""
    values = values.view(f"u{values.itemsize}")
    lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << bits
    offsets = cursors = np.cumsum(lengths, dtype=np.int64) - lengths
    data = np.empty(lengths.sum(), np.uint8)
    while len(values):
        has_more = values > 127
        data[cursors] = values.astype(np.uint8) | has_more * np.uint8(128)
        active = np.flatnonzero(has_more)
        values = values[active] >> 7
        cursors = cursors[active] + 1
    return data.tobytes(), offsets[starts]


def _read_varints(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    active = np.flatnonzero(data[ends - 1] > 127)
    cursors = ends[active] - 1
    while len(active):
        values[active] = values[active] << 7 | data[cursors] & 127
        remaining = np.flatnonzero(data[cursors - 1] > 127)
        active = active[remaining]
        cursors = cursors[remaining] - 1
    return values
