"""Bit-sliced Hamming distance search, comparing one fingerprint with 64 others at a time.

Fingerprints are transposed into bit planes: word ``w`` of plane ``b`` holds bit ``b`` of the 64
fingerprints in block ``w``, one per lane. Distance counters use the same layout, one word per
counter bit, so a few bitwise operations update 64 counters.
"""

from collections.abc import Iterator

import numpy as np

from cellarwork.llm.batches import expand_segments, slice_bounds

BITS = 64
LANES = 64
PLANES_BETWEEN_CHECKS = 8
BLOCKS_PER_BATCH = 1 << 14
LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(LANES + 1)], np.uint64)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of pairs ``i < j < stops[i]`` within Hamming distance ``radius``."""
    planes = _to_bit_planes(fingerprints)
    rows = np.flatnonzero(np.arange(len(stops)) + 1 < stops)
    first_block = (rows + 1) // LANES
    block_counts = (stops[rows] - 1) // LANES - first_block + 1
    for start, stop in slice_bounds(block_counts, BLOCKS_PER_BATCH):
        row_offsets, block_offsets = expand_segments(block_counts[start:stop])
        probes = rows[start + row_offsets]
        blocks = first_block[start + row_offsets] + block_offsets
        below_stop = LOW_LANE_MASKS[np.clip(stops[probes] - blocks * LANES, 0, LANES)]
        up_to_probe = LOW_LANE_MASKS[np.clip(probes + 1 - blocks * LANES, 0, LANES)]
        candidates = below_stop & ~up_to_probe
        matches, lanes = _find_lanes_within_radius(
            planes, fingerprints[probes], blocks, candidates, radius
        )
        match_idx, lane_idx = np.nonzero(unpack_bits(lanes))
        yield probes[matches[match_idx]], blocks[matches[match_idx]] * LANES + lane_idx


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block and return the matching probe indices and lane masks.

    Counters are initialized to overflow at distance ``radius + 1``, which clears the lane's mask
    bit. A block is pruned once it has no active lanes.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = np.zeros((counter_bits, len(probes)), np.uint64)
    counters[[i for i in range(counter_bits) if bias >> i & 1]] = LOW_LANE_MASKS[LANES]
    indices = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        low_diff, high_diff = (
            planes[b][blocks] ^ -(probes >> b & 1) for b in (bit, bit + 1)
        )
        # Add two planes at once with a carry-save adder, so only one carry has to propagate.
        partial_sum = low_diff ^ high_diff
        carry = (low_diff & high_diff) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for counter in counters[1:]:
            carry, counter[:] = counter & carry, counter ^ carry
        lanes = lanes & ~carry
        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            indices, probes, blocks, lanes = (
                x[active] for x in (indices, probes, blocks, lanes)
            )
            counters = counters[:, active]
    return indices, lanes
