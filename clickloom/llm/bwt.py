"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

Merging follows Holt and McMillan, "Merging of Multi-String BWTs with Applications", 2014, with the
blocks and longest common prefixes (LCPs) of Egidi and Manzini, "Lightweight BWT and LCP Merging via
the Gap Algorithm", 2017. Those algorithms extend the compared prefix by one symbol per pass. This
implementation uses prefix doubling, so a depth of 200 takes 8 passes.
"""

from collections.abc import Sequence

import numpy as np

from clickloom.llm.arrays import change_mask, lengths_to_offsets

# The end-of-string marker. Byte b is encoded as symbol b + 1. End markers sort first, in string order.
END_MARKER = 0
# Two ranks and a position are packed into one 63-bit sort key.
MAX_SHARD_SYMBOLS = 1 << 21


def transform(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of one shard of strings. Positions include an `END_MARKER` after each string."""
    text = np.insert(data.astype(np.uint16) + 1, offsets[1:], END_MARKER)
    if len(text) > MAX_SHARD_SYMBOLS:
        raise ValueError(
            f"A shard may have {MAX_SHARD_SYMBOLS} symbols, not {len(text)}."
        )
    suffix_array = _sort_suffixes(text)
    return text[suffix_array - 1], suffix_array


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs, ordered by the first `depth` symbols of their suffixes.

    Returns the row indices into the concatenated BWTs, and each row's LCP with the previous row,
    capped at `depth`. Only the BWTs are read.

    A block is a range of the interleave whose suffixes are equal up to the current depth. Each pass
    splits a block by the block ranks of the suffixes that many symbols ahead. Each shard's rows are
    already in that order, so the pass merges sorted runs. Singleton blocks are skipped in later passes.
    """
    shard_offsets = lengths_to_offsets([len(symbols) for symbols in bwts])
    successors = np.concatenate(
        [
            offset + np.argsort(symbols, kind="stable")
            for offset, symbols in zip(shard_offsets, bwts)
        ]
    )
    first_symbols = np.concatenate(bwts)[successors]
    interleave = np.argsort(first_symbols, kind="stable")
    first_symbols = first_symbols[interleave]

    ranks = np.empty(len(interleave), np.int32)
    is_block_start = change_mask(first_symbols) | (first_symbols == END_MARKER)
    lcp = np.where(is_block_start, 0, depth)
    rows, positions, active_ranks = _assign_block_ranks(
        ranks, interleave, np.arange(len(interleave)), is_block_start
    )
    levels = []
    while len(rows) and 1 << len(levels) < depth:
        keys = active_ranks << 32 | ranks.take(successors.take(rows))
        order = np.argsort(keys, kind="stable")
        interleave[positions] = rows = rows.take(order)

        is_block_start = change_mask(keys.take(order))
        split_idx = np.flatnonzero(is_block_start & ~change_mask(active_ranks))
        extra_lcp = _common_prefix_lengths(
            levels,
            successors.take(rows.take(split_idx - 1)),
            successors.take(rows.take(split_idx)),
        )
        lcp[positions.take(split_idx)] = (1 << len(levels)) + extra_lcp

        levels.append((ranks.copy(), successors.copy()))
        rows, positions, active_ranks = _assign_block_ranks(
            ranks, rows, positions, is_block_start
        )
        successors[rows] = successors.take(successors.take(rows))
    return interleave, np.minimum(lcp, depth)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, starting with as many symbols as fit in a sort key."""
    is_end = text == END_MARKER
    codes = np.where(is_end, np.cumsum(is_end), text + is_end.sum())
    position_bits = (len(text) - 1).bit_length()
    code_bits = int(codes.max(initial=1)).bit_length()
    prefix_length = (63 - position_bits) // code_bits
    codes, keys = np.pad(codes, (0, prefix_length)), 0
    for offset in range(prefix_length):
        keys = keys << code_bits | codes[offset : offset + len(text)]

    suffix_array = np.arange(len(text))
    ranks = np.empty(len(text), np.int32)
    positions = suffixes = np.arange(len(text))
    while len(positions):
        packed = np.sort(keys << position_bits | suffixes)
        suffix_array[positions] = suffixes = packed & ((1 << position_bits) - 1)
        suffixes, positions, active_ranks = _assign_block_ranks(
            ranks, suffixes, positions, change_mask(packed >> position_bits)
        )
        keys = active_ranks << position_bits | ranks.take(suffixes + prefix_length)
        prefix_length = 2 * prefix_length
    return suffix_array


def _assign_block_ranks(
    ranks: np.ndarray,
    rows: np.ndarray,
    positions: np.ndarray,
    is_block_start: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Update `ranks` in place with the start position of each row's block.

    Returns the rows in non-singleton blocks, with their positions and ranks.
    """
    ranks[rows] = block_starts = np.maximum.accumulate(positions * is_block_start)
    tied_idx = np.flatnonzero(~(is_block_start & np.append(is_block_start[1:], True)))
    return rows.take(tied_idx), positions.take(tied_idx), block_starts.take(tied_idx)


def _common_prefix_lengths(
    levels: list[tuple[np.ndarray, np.ndarray]], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the LCP of each pair of rows by binary lifting.

    Level i holds the block ranks at depth 2**i and each row's successor 2**i symbols ahead.
    """
    lengths = np.zeros(len(left), np.int32)
    for ranks, successors in reversed(levels):
        is_same_block = ranks.take(left) == ranks.take(right)
        lengths = lengths << 1 | is_same_block
        pairs = np.flatnonzero(is_same_block)
        left[pairs], right[pairs] = successors.take(left.take(pairs)), successors.take(
            right.take(pairs)
        )
    return lengths
