"""Remove passages that already occur in an earlier document.

A window is a fixed number of consecutive words, and its minimizer is the short n-gram in it with the lowest hash.
Identical windows have the same minimizer, and adjacent windows usually share one. A run of such windows (a
super-k-mer) is therefore shuffled to its minimizer's bucket as one string, about a quarter the size of its windows.
Each bucket sorts its windows and compares their words, so hash collisions cannot cause false positives.
See Deorowicz et al., "KMC 2: fast and resource-frugal k-mer counting" (2015).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, length, struct
from xxhash import xxh64_intdigest

from fleetgauge.llm.arrays import (
    TEXT_BYTES_EXPR,
    TEXT_HASH_EXPR,
    get_binary_buffers,
    dictionary_encode_slices,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
    splitmix64,
    split_batches_by_bytes,
)
from fleetgauge.operators.skew import join_lookup
from fleetgauge.sources.scratch import materialize_and_clean_shuffle, release

_CHUNK_BYTES = 2 << 20
_PHRASE_WORDS = 3
# Limits the size of the broadcast skew mask, which takes one byte per bucket.
_MAX_BUCKETS = 1 << 25
# A bucket is skewed if its load exceeds this multiple of the mean.
_SKEW_FACTOR = 3
# One row per document chunk and bucket. A `settled` segment is a known duplicate, so its words are omitted.
_SEGMENT_SCHEMA = (
    "bucket bigint, doc_id array<bigint>, variant array<bigint>, position array<int>, windows array<int>,"
    " settled array<boolean>, words binary"
)
_SPAN_SCHEMA = "doc_id bigint, variant bigint, start bigint, end bigint"


def remove_duplicate_spans(
    documents: DataFrame, window: int = 13, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from each `(doc_id, text)` row. Triggers Spark jobs.

    Returns `doc_id, text, n_words, n_removed`, and `others`, a struct of all input columns except the text.
    Removed words lose their trailing whitespace; all other whitespace is preserved.

    Null text stays null and has zero words. Texts shorter than a window and rows with a null ID are unchanged.
    Duplicates within one document are kept. Rows that share an ID are not deduplicated against each other, and
    each gets its own spans. Texts are never truncated, and empty input returns no rows.
    """
    variant = _build_variant_column(documents)
    spans = find_duplicate_spans(documents, window, bucket_bytes, variant).groupBy(
        "doc_id", "variant"
    )
    # Materialize first so that the super-k-mer shuffle files are deleted before the texts are shuffled.
    spans_by_doc = materialize_and_clean_shuffle(
        spans.agg(collect_set(struct("start", "end")).alias("spans"))
    )
    others = struct("*").dropFields("text").alias("others")
    texts = documents.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), others
    )
    schema = texts.selectExpr(
        "*", "CAST(NULL AS BIGINT) AS n_words", "CAST(NULL AS BIGINT) AS n_removed"
    ).schema
    return join_lookup(
        texts.withColumn("variant", variant), spans_by_doc, ["doc_id", "variant"]
    ).mapInArrow(_remove_spans_from_batches, schema)


def find_duplicate_spans(
    documents: DataFrame,
    window: int = 13,
    bucket_bytes: int = 2 << 20,
    variant: Column | None = None,
) -> DataFrame:
    """Find spans covered by windows that also occur in a document with a smaller ID. Triggers Spark jobs.

    Returns `doc_id, variant, start, end` with zero-based, end-exclusive word offsets; spans may overlap. `variant`
    is a bigint that distinguishes texts sharing an ID and defaults to the text hash. Words are split on ASCII
    whitespace and compared without normalization. Each bucket receives the windows of about `bucket_bytes` of text.

    Skew is mitigated in two ways. Each task deduplicates its own documents before the shuffle, which reduces
    the number of copies. Bucket loads are also counted up front: the windows of a skewed bucket, whose
    minimizer is a very common phrase, are redistributed by a hash of the full window.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    spark = documents.sparkSession
    variant = (expr(TEXT_HASH_EXPR) if variant is None else variant).alias("variant")
    texts = documents.select(
        col("doc_id").cast("bigint"), variant, expr(TEXT_BYTES_EXPR)
    ).filter("doc_id IS NOT NULL")
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    # Use several buckets per partition so that hash partitioning stays balanced.
    min_buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(max(min_buckets, math.ceil(total_bytes / bucket_bytes)), _MAX_BUCKETS)
    skew_mask = spark.sparkContext.broadcast(
        _detect_skewed_buckets(texts, window, buckets)
    )

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches, _CHUNK_BYTES):
            windows = _Windows.of_documents(chunk, window)
            word_hashes = windows.word_hashes()
            bucket = windows.minimizers(word_hashes) % buckets
            if (is_skewed := skew_mask.value[bucket]).any():
                bucket[is_skewed] = (
                    _rolled(word_hashes, window)[windows.starts[is_skewed]] % buckets
                )
            is_duplicate = windows.repeated()
            bucket[is_duplicate] = splitmix64(windows.doc_ids[is_duplicate]) % buckets
            yield windows.parcels(bucket.astype(np.int64), is_duplicate)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_duplicates(batches, window, 2 * bucket_bytes)

    # A retried task must flag the same windows as duplicates, so chunking must not depend on input order.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return (
        sorted_texts.mapInArrow(emit_segments, _SEGMENT_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(find_duplicates, _SPAN_SCHEMA)
    )


def _build_variant_column(documents: DataFrame) -> Column:
    """Return the text hash if any ID is duplicated, otherwise a constant, which avoids shuffle overhead."""
    duplicate_ids = (
        documents.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
    )
    return expr("0L" if duplicate_ids.isEmpty() else TEXT_HASH_EXPR)


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over word segments, each with its offset in `words`, source document and position."""

    width: int
    words: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    doc_ids: np.ndarray
    variants: np.ndarray
    positions: np.ndarray

    @classmethod
    def of_stretches(
        cls,
        data: bytes,
        lengths: np.ndarray,
        doc_ids: np.ndarray,
        variants: np.ndarray,
        positions: np.ndarray,
        width: int,
    ) -> "_Windows":
        """Build windows from the concatenated segments in `data`, where each word is followed by one space."""
        word_ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1
        words, vocabulary = dictionary_encode_slices(
            data, np.concatenate([[0], word_ends])
        )
        counts = np.maximum(lengths - width + 1, 0)
        starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
        locations = (
            np.repeat(doc_ids, counts),
            np.repeat(variants, counts),
            concat_ranges(positions, counts),
        )
        return cls(width, words, vocabulary, starts, *locations)

    @classmethod
    def of_documents(cls, chunk: pa.RecordBatch, width: int) -> "_Windows":
        texts = [b" ".join([*text.split(), b""]) for text in chunk["text"].to_pylist()]
        lengths = np.array([text.count(b" ") for text in texts])
        locations = (
            chunk["doc_id"].to_numpy(),
            chunk["variant"].to_numpy(),
            np.zeros_like(lengths),
        )
        return cls.of_stretches(b"".join(texts), lengths, *locations, width)

    def word_hashes(self) -> np.ndarray:
        """Return word hashes that are consistent across tasks, unlike the dictionary indices in `words`."""
        vocabulary_hashes = map(
            xxh64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64)[self.words]

    def minimizers(self, word_hashes: np.ndarray) -> np.ndarray:
        phrase_words = min(_PHRASE_WORDS, self.width)
        min_hashes = _rolled(word_hashes, phrase_words)
        for _ in range(self.width - phrase_words):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        return min_hashes[self.starts]

    def repeated(self) -> np.ndarray:
        """Flag windows that also occur in this set under a smaller ID. Sorts by hash, then by words on ties."""
        hashes = _rolled(self.words.astype(np.uint64), self.width)[self.starts]
        order = np.argsort(hashes)
        hash_counts = np.diff(find_run_boundaries(hashes[order]))
        candidates = order[np.repeat(hash_counts > 1, hash_counts)]
        is_duplicate = np.zeros(len(hashes), bool)
        if len(candidates):
            window_keys = sliding_window_view(self.words, self.width)[
                self.starts[candidates]
            ]
            window_keys = window_keys.view(
                f"S{self.words.itemsize * self.width}"
            ).ravel()
            order = np.argsort(window_keys)
            candidates = candidates[order]
            bounds = find_run_boundaries(window_keys[order])
            min_doc_ids = np.minimum.reduceat(self.doc_ids[candidates], bounds[:-1])
            is_duplicate[candidates] = self.doc_ids[candidates] > np.repeat(
                min_doc_ids, np.diff(bounds)
            )
        return is_duplicate

    def runs(self, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each run of adjacent windows with equal keys."""
        indices = np.arange(len(self.starts))
        bounds = find_run_boundaries(
            self.starts - indices,
            self.positions - indices,
            self.doc_ids,
            self.variants,
            *keys,
        )
        return bounds[:-1], np.diff(bounds)

    def parcels(self, bucket: np.ndarray, settled: np.ndarray) -> pa.RecordBatch:
        """Serialize the super-k-mers into one row per bucket, compressing each bucket's words together."""
        run_starts, counts = self.runs(bucket, settled)
        order = np.argsort(bucket[run_starts], kind="stable")
        run_starts = run_starts[order]
        counts = counts[order]
        lengths = np.where(settled[run_starts], 0, counts + self.width - 1)
        data, word_offsets = get_binary_buffers(
            self.vocabulary.take(
                self.words[concat_ranges(self.starts[run_starts], lengths)]
            )
        )
        bounds = find_run_boundaries(bucket[run_starts])
        compress = zstandard.ZstdCompressor(level=2).compress
        compressed = [
            compress(data[start:end])
            for start, end in pairwise(
                word_offsets[lengths_to_offsets(lengths)[bounds]]
            )
        ]
        group_by_bucket = partial(pa.ListArray.from_arrays, bounds.astype(np.int32))
        columns = {
            "bucket": bucket[run_starts[bounds[:-1]]],
            "doc_id": group_by_bucket(self.doc_ids[run_starts]),
            "variant": group_by_bucket(self.variants[run_starts]),
            "position": group_by_bucket(self.positions[run_starts].astype(np.int32)),
            "windows": group_by_bucket(counts.astype(np.int32)),
            "settled": group_by_bucket(settled[run_starts]),
            "words": pa.array(compressed, pa.binary()),
        }
        return pa.record_batch(columns)


def _rolled(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash over each window of `width` consecutive values."""
    count = max(len(values) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for shift in range(width):
        hashes += values[shift : shift + count]
        hashes *= 0x9E3779B97F4A7C15
    return hashes ^ (hashes >> 32)


def _detect_skewed_buckets(texts: DataFrame, window: int, buckets: int) -> np.ndarray:
    """Flag buckets that would receive far more windows than average if partitioned by minimizer alone."""

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches, _CHUNK_BYTES):
            windows = _Windows.of_documents(chunk, window)
            bucket_ids = (
                windows.minimizers(windows.word_hashes())[~windows.repeated()] % buckets
            )
            yield pa.record_batch(
                list(np.unique(bucket_ids.astype(np.int64), return_counts=True)),
                ["bucket", "load"],
            )

    by_bucket = texts.mapInArrow(count_windows, "bucket bigint, load bigint").groupBy(
        "bucket"
    )
    loads = materialize_and_clean_shuffle(by_bucket.agg(F.sum("load").alias("load")))
    mean_load = loads.agg(F.sum("load") / buckets).scalar()
    skew_mask = np.zeros(buckets, bool)
    skew_mask[
        loads.filter(col("load") > _SKEW_FACTOR * mean_load)
        .toArrow()["bucket"]
        .to_numpy()
    ] = True
    release(loads)
    return skew_mask


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], window: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in one bucket.

    A very common passage can arrive once per chunk. To limit memory use, the buffer is compacted whenever it
    exceeds `max_bytes`: duplicates are marked for output, and only the first occurrences so far enter the next sort.
    """
    buffer = []
    for batch in batches:
        if sum(segments.nbytes for segments in buffer) > max_bytes:
            spans, windows = _unpack_segments(pa.concat_batches(buffer), window)
            yield spans
            buffer = [
                windows.parcels(np.zeros_like(windows.starts), windows.repeated()).cast(
                    batch.schema
                )
            ]
            max_bytes = max(max_bytes, 2 * buffer[0].nbytes)
        buffer.append(batch)
    spans, windows = _unpack_segments(pa.concat_batches(buffer), window)
    yield spans
    is_duplicate = windows.repeated()
    run_starts, counts = windows.runs(is_duplicate)
    run_starts, counts = (
        run_starts[is_duplicate[run_starts]],
        counts[is_duplicate[run_starts]],
    )
    yield _build_span_batch(
        windows.doc_ids[run_starts],
        windows.variants[run_starts],
        windows.positions[run_starts],
        counts,
        window,
    )


def _unpack_segments(
    segments: pa.RecordBatch, window: int
) -> tuple[pa.RecordBatch, _Windows]:
    """Deserialize segments into known duplicate spans and the windows that still need to be compared."""
    doc_ids, variants, positions, counts, is_duplicate = (
        pc.list_flatten(segments[name]).to_numpy(zero_copy_only=False)
        for name in ("doc_id", "variant", "position", "windows", "settled")
    )
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, segments["words"].to_pylist())
    )
    lengths = np.where(is_duplicate, 0, counts + window - 1)
    windows = _Windows.of_stretches(data, lengths, doc_ids, variants, positions, window)
    return (
        _build_span_batch(
            doc_ids[is_duplicate],
            variants[is_duplicate],
            positions[is_duplicate],
            counts[is_duplicate],
            window,
        ),
        windows,
    )


def _build_span_batch(
    doc_ids: np.ndarray,
    variants: np.ndarray,
    positions: np.ndarray,
    windows: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    starts = positions.astype(np.int64)
    ends = starts + windows + window - 1
    return pa.record_batch(
        {"doc_id": doc_ids, "variant": variants, "start": starts, "end": ends}
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _CHUNK_BYTES):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        cleaned_texts, n_words, n_removed = zip(
            *map(_remove_spans, texts, batch["spans"])
        )
        columns = {
            "doc_id": batch["doc_id"],
            "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            "others": batch["others"],
            "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
        }
        yield pa.record_batch(columns)


def _remove_spans(
    text: bytes | None, spans: pa.ListScalar
) -> tuple[bytes | None, int, int]:
    """Return the text with the spans removed, its original word count, and the number of words removed."""
    if not text:
        return text, 0, 0
    if not spans.is_valid:
        return text, len(text.split()), 0
    data = np.frombuffer(text, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_starts = np.flatnonzero(~is_space & np.concatenate([[True], is_space[:-1]]))
    starts, ends = (
        np.minimum(field.to_numpy(), len(word_starts))
        for field in spans.values.flatten()
    )
    is_removed = np.zeros(len(word_starts), bool)
    is_removed[concat_ranges(starts, ends - starts)] = True
    keep_mask = np.repeat(
        np.concatenate([[True], ~is_removed]),
        np.diff(word_starts, prepend=0, append=len(data)),
    )
    return data[keep_mask].tobytes(), len(word_starts), int(is_removed.sum())
