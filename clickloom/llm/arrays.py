"""NumPy helpers for tasks. Many sequences are held as one flat array with offsets, as Arrow holds them."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on so many bytes of text at a time, which keeps its arrays within the processor's cache.
SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """A polynomial hash of every `length` consecutive unsigned 64-bit symbols, by the position of the first."""
    if length == 1:
        return symbols
    if len(symbols) < length:
        return symbols[:0]
    if length % 2:
        return (
            hash_ngrams(symbols, length - 1)[:-1] * GOLDEN_GAMMA + symbols[length - 1 :]
        )
    half = length // 2
    halves = hash_ngrams(symbols, half)
    return halves[:-half] * pow(GOLDEN_GAMMA, half, 1 << 64) + halves[half:]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where sequences of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of its sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions at which `length` elements of one sequence start, and the sequences' offsets into them."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before. The first does."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the maximal runs of marked positions."""
    edges = np.flatnonzero(np.diff(marked, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals, in order. Intervals that touch become one."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` positions lie in any of the intervals."""
    edges = np.concatenate(
        ([0], np.column_stack(merge_intervals(starts, ends)).ravel(), [size])
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries, and their offsets. A null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of lists, and their offsets. A null is empty."""
    return lists.flatten(), lengths_to_offsets(value_lengths(lists))


def value_lengths(values: pa.Array) -> np.ndarray:
    """The length of every list, or the bytes of every string. A null is empty."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy().astype(np.int64)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """These stretches of `data` as binaries."""
    content = data.tobytes()
    return pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def merge_spans_by_row(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of the unions of lists of spans, one list for each sequence of `offsets`."""
    spans, span_offsets = flatten_lists(spans)
    apart = offsets + np.arange(len(offsets))
    starts, ends = merge_intervals(
        *(
            edge.to_numpy() + apart[offsets_to_row_indices(span_offsets)]
            for edge in spans.flatten()
        )
    )
    row = np.searchsorted(apart, starts, "right") - 1
    return row, starts - apart[row], ends - apart[row]


def to_span_lists(
    rows: int, row: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """One list of structs (`start`, `end`) for each of `rows`, from spans in the order of their `row`."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(spans, np.searchsorted(row, np.arange(rows + 1)))


def remove_byte_ranges(
    data: np.ndarray,
    offsets: np.ndarray,
    row: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """The binaries of `data` less the given stretches, which are in order and do not overlap."""
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(row, np.arange(len(offsets)))
    ]
    return to_binary_array(
        data[~coverage_mask(len(data), starts, ends)], offsets - removed_before
    )


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut rows into stretches whose sizes add up to `limit` at most. A larger row stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def map_slices(
    function: Callable[..., pa.Array], *columns: pa.Array, limit: int = SLICE_BYTES
) -> pa.Array:
    """Apply a row-by-row function to the columns a slice at a time, sized by the first column."""
    parts = list(slice_by_size(value_lengths(columns[0]), limit)) or [slice(0, 0)]
    result = pa.concat_arrays(
        [function(*(column[part] for column in columns)) for part in parts]
    )
    release_memory()
    return result


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of the batches a slice at a time, sized by their `text`."""
    for batch in batches:
        for part in slice_by_size(value_lengths(batch["text"]), limit):
            yield batch[part]
    release_memory()


def release_memory() -> None:
    """Return freed memory to the system. Workers outlive their tasks, and idle ones would keep their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
