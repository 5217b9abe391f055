"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Document text as UTF-8 bytes, with null treated as empty.
TEXT_BYTES_EXPR = "CAST(coalesce(text, '') AS BINARY) AS text"
# Content hash that distinguishes rows with the same id but different text.
TEXT_HASH_EXPR = "xxhash64(CAST(coalesce(text, '') AS BINARY))"


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that memory use scales with `max_bytes` plus one full `text` value."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_boundaries(lengths_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, end - start)
        release_unused_memory()


def release_unused_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches_by_rows(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous items with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def dictionary_encode_slices(
    data: bytes, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split `data` at `offsets` and dictionary-encode the slices. Return the indices and the dictionary."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def get_binary_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy views of a binary array's data and offsets buffers."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8), offsets


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def cache_per_worker(spark: SparkSession, factory: Callable, *args: object) -> Callable:
    """Broadcast `args`, which must be bounded in size, and return a getter that lazily caches `factory(*args)`.

    Python workers retain broadcast values across tasks, so the object is built once per worker.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> object:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
