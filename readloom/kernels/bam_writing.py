"""Encode the sections of a sorted BAM file and its BAI index."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from readloom.kernels.bam import MAGIC
from readloom.kernels.bam_records import FIXED_FIELDS
from readloom.kernels.bases import concat_ranges, start_offsets, flatten
from readloom.kernels.bgzf import CONTENT_PER_BLOCK, MAX_BLOCK_SIZE, deflate

# From the SAM/BAM specification: the BAI magic bytes and the log2 bin sizes, smallest first.
INDEX_MAGIC = b"BAI\x01"
BIN_SHIFTS = (14, 17, 20, 23, 26, 29)


def encode_header(lines: list[str], contigs: list[tuple[str, int]]) -> bytes:
    """Encode and compress the BAM header from its text lines and the (name, length) of each contig."""

    def pack_string(text: str) -> bytes:
        return struct.pack("<i", len(text.encode())) + text.encode()

    contig_bytes = b"".join(
        pack_string(name + "\0") + struct.pack("<i", length) for name, length in contigs
    )
    return b"".join(
        deflate(
            MAGIC
            + pack_string("\n".join([*lines, ""]))
            + struct.pack("<i", len(contigs))
            + contig_bytes
        )
    )


def _compute_bins(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the smallest bin that contains each interval."""
    bins = np.zeros(len(starts), np.int64)
    for level, shift in enumerate(reversed(BIN_SHIFTS)):
        bins = np.where(
            starts >> shift == (ends - 1) >> shift,
            (8**level - 1) // 7 + (starts >> shift),
            bins,
        )
    return bins


def encode_records(batch: pa.RecordBatch, offset: int) -> tuple[bytes, pa.Table]:
    """Encode sorted records, with updated contig indices and flags, as BGZF blocks to be written at byte ``offset``.

    Also returns the virtual offset range of the records in each bin and each linear index window.
    """
    data, sizes = flatten(batch["record_bytes"])
    contigs, starts, ends = (
        batch[name].to_numpy() for name in ("contig_no", "first", "end")
    )
    if ends.max() > 1 << BIN_SHIFTS[-1]:
        raise ValueError(f"a BAI index cannot hold position {ends.max()}")
    data = data.copy()
    fixed_indices = start_offsets(sizes)[:, None] + np.arange(FIXED_FIELDS.itemsize)
    fixed_fields = data[fixed_indices].view(FIXED_FIELDS)
    bins = _compute_bins(starts, ends)
    updates = {
        "contig": contigs,
        "mate_contig": batch["mate_no"],
        "flags": batch["flags"],
        "bin": bins,
    }
    for name, values in updates.items():
        fixed_fields[name][:, 0] = values
    data[fixed_indices] = fixed_fields.view(np.uint8)
    blocks = deflate(
        np.insert(
            data, start_offsets(sizes).repeat(4), sizes.astype("<i4").view(np.uint8)
        ).tobytes()
    )

    block_idx, offset_in_block = np.divmod(
        np.append(0, np.cumsum(sizes + 4)), CONTENT_PER_BLOCK
    )
    virtual_offsets = (
        np.cumsum([offset, *map(len, blocks)])[block_idx] * MAX_BLOCK_SIZE
        + offset_in_block
    )
    placed = np.flatnonzero((contigs >= 0) & (starts >= 0))
    first_windows = starts[placed] >> BIN_SHIFTS[0]
    window_counts = ((ends[placed] - 1) >> BIN_SHIFTS[0]) - first_windows + 1
    rows = np.append(placed, placed.repeat(window_counts))
    keys = {
        "contig_no": contigs[rows],
        "is_bin": np.arange(len(rows)) < len(placed),
        "slot": np.append(bins[placed], concat_ranges(first_windows, window_counts)),
    }
    entries = pa.table(
        {**keys, "begin": virtual_offsets[rows], "stop": virtual_offsets[rows + 1]}
    )
    entries = entries.group_by(list(keys), use_threads=False).aggregate(
        [("begin", "min"), ("stop", "max")]
    )
    return b"".join(blocks), entries.rename_columns(
        {"begin_min": "begin", "stop_max": "stop"}
    )


def contig_index(entries: pa.Table) -> bytes:
    """Encode one contig's BAI section. Each bin has one chunk, and an empty window points to the next record."""
    is_bin, slots, starts, ends = (
        entries[name].to_numpy() for name in ("is_bin", "slot", "begin", "stop")
    )
    chunks = sorted(zip(slots[is_bin], starts[is_bin], ends[is_bin]))
    bin_bytes = b"".join(
        struct.pack("<IiQQ", bin_id, 1, start, end) for bin_id, start, end in chunks
    )
    windows = np.full(slots[~is_bin].max(initial=-1) + 1, np.iinfo(np.int64).max, "<i8")
    windows[slots[~is_bin]] = starts[~is_bin]
    linear_index = np.minimum.accumulate(windows[::-1])[::-1]
    return (
        struct.pack("<i", len(chunks))
        + bin_bytes
        + struct.pack("<i", len(windows))
        + linear_index.tobytes()
    )
