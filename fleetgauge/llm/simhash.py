"""Group near copies of documents by their SimHash fingerprints.

The search follows Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018).
Lay the 64 bits out as a ring of m segments. If two fingerprints differ in at most d bits, there is a segment
from which every chain of l consecutive segments holds at most l * d / m of the differences. With m = d + 1,
that segment is equal in both and the next differs in at most one bit. These two links of the chain choose
the buckets in which fingerprints meet, and the longer chains prune each bucket before the Hamming check.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, min_by, struct, to_json
from xxhash import xxh64_intdigest

from fleetgauge.llm.arrays import TEXT_BYTES_EXPR, TEXT_HASH_EXPR, find_run_boundaries
from fleetgauge.llm.clusters import EDGE_SCHEMA, find_component_roots, contract_to_stars
from fleetgauge.operators.skew import join_lookup, find_skewed_keys, split_skewed_rows
from fleetgauge.sources.scratch import materialize, release

_SEED = 42
_ALL_BITS = -1
_SHINGLE_BLOCK_SIZE = 100_000
# Fingerprints share a bucket if they have the same `bits` under a `mask` made for chains from segment `start`.
_BUCKET_KEY = ("start", "mask", "bits")


def find_simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 4096,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for each row of `(doc_id, text)`. Runs jobs.

    Fingerprints link if at most `max_distance` bits differ, and `component_id` is the smallest id that links
    lead to. Every link is found: a bucket above `max_bucket` fingerprints is split exactly, not cut short.

    Null and blank texts have fingerprint 0 and link like any other. Texts of any length are read whole.
    Repeated rows get a row each, and a shared id links nothing. A row with a null id links like any other, and
    a group of only such rows has a null `component_id`. An empty table gives no rows.
    """
    prints = materialize(fingerprints(documents, shingle_words))
    members = join_lookup(
        prints,
        _find_group_representatives(prints, max_distance, max_bucket),
        ["fingerprint"],
    )
    return members.selectExpr("doc_id", "fingerprint", "first.doc_id AS component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 4096,
) -> DataFrame:
    """Of each of the `simhash_groups`, keep one row with the smallest id, with all its columns. Runs jobs.

    Rows that share an id are judged by their own texts, and a repeated row stays once. Where several rows of a
    group have its smallest id, every run chooses the same. Rows with a null id are left alone.
    """
    prints = materialize(fingerprints(documents, shingle_words))
    groups = _find_group_representatives(prints, max_distance, max_bucket)
    members = join_lookup(prints.filter("doc_id IS NOT NULL"), groups, ["fingerprint"])
    counted = members.groupBy(
        "doc_id", "text_hash", expr("struct(doc_id, text_hash) = first AS stays")
    ).count()
    copies = materialize(counted.filter("count > 1 OR NOT stays").drop("count"))
    release(prints, groups)

    key = ["doc_id", "text_hash"]
    rows = documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        f"{TEXT_HASH_EXPR} AS text_hash",
        "struct(*) AS row",
    )
    kept = rows.join(copies, key, "anti")
    repeated = copies.filter("stays")
    if not repeated.isEmpty():
        kept = kept.union(
            rows.join(repeated, key, "semi")
            .groupBy(key)
            .agg(min_by("row", to_json("row")))
        )
    return kept.select("row.*")


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id`, a `text_hash`, and the `fingerprint`, whose 64 bits are held in a signed integer."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array(
                [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column("fingerprint", prints)

    texts = documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        f"{TEXT_HASH_EXPR} AS text_hash",
        TEXT_BYTES_EXPR,
    )
    return texts.mapInArrow(
        of_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The bits that are set in the XXH64 of over half the word shingles. A shorter text is its own shingle.

    Only A to Z are put in lower case, and only ASCII white space parts words.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    votes = np.zeros(64, np.int64)
    for _ in range(0, len(words), _SHINGLE_BLOCK_SIZE):
        block = np.fromiter(islice(hashes, _SHINGLE_BLOCK_SIZE), "<u8")
        votes += 2 * np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32
        ) - len(block)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)


def _find_group_representatives(
    prints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """A stored row per different `fingerprint`, with the `first (doc_id, text_hash)` of its group."""
    if not 0 <= max_distance < 16 or max_bucket < 2**max_distance:
        raise ValueError(
            "Expected max_distance from 0 to 15 and max_bucket >= 2 ** max_distance"
        )
    # Exact copies become one node here, however many they are.
    first = expr("min(IF(doc_id IS NULL, NULL, struct(doc_id, text_hash))) AS first")
    nodes = materialize(prints.groupBy("fingerprint").agg(first))
    buckets = (
        _assign_bounded_buckets(nodes, max_distance, max_bucket)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
    )
    roots = find_component_roots(
        buckets.mapInArrow(
            partial(_build_bucket_edges, max_distance=max_distance), EDGE_SCHEMA
        )
    )
    rooted = nodes.join(roots, expr("fingerprint = node"), "left")
    rooted = rooted.selectExpr(
        "fingerprint", "first", "coalesce(root, fingerprint) AS root"
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    groups = materialize(
        join_lookup(rooted.drop("first"), firsts, ["root"], "inner").drop("root")
    )
    release(nodes, roots)
    return groups


def _split_mask(mask: int, count: int) -> list[int]:
    """Deal the set bits of a signed mask into `count` masks of neighboring bits."""
    bits = np.left_shift(1, np.arange(64))
    return [
        int(np.bitwise_or.reduce(part))
        for part in np.array_split(bits[bits & mask != 0], count)
    ]


def _assign_bounded_buckets(
    nodes: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Enter each fingerprint in buckets of at most `max_bucket`, so that any two that link share one."""
    ring = _split_mask(_ALL_BITS, max_distance + 1)
    # The one difference that the second segment may hold lies in one of its quarters.
    masks = [
        struct(
            lit(start).alias("start"),
            lit(first | second & ~quarter).cast("bigint").alias("mask"),
        )
        for start, (first, second) in enumerate(zip(ring, ring[1:] + ring[:1]))
        for quarter in _split_mask(second, 4)
    ]
    entries = nodes.select("fingerprint", inline(array(*masks)))
    bounded = []
    while True:
        keyed = entries.withColumn("bits", expr("fingerprint & mask"))
        ordinary, crowded = split_skewed_rows(
            keyed, find_skewed_keys(keyed, _BUCKET_KEY, max_bucket)
        )
        bounded.append(ordinary)
        if crowded is None:
            return reduce(DataFrame.unionByName, bounded)
        narrowed = crowded.drop("bits").mapInArrow(
            partial(_split_buckets, max_distance=max_distance), entries.schema
        )
        entries = materialize(narrowed)


def _split_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Split buckets: of `max_distance + 1` parts of the bits outside the mask, linked fingerprints share one."""
    for batch in batches:
        masks, which = np.unique(batch["mask"].to_numpy(), return_inverse=True)
        wider = np.array(
            [
                [mask | part for part in _split_mask(~mask, max_distance + 1)]
                for mask in masks.tolist()
            ]
        )
        for column in wider.T:
            yield batch.set_column(
                batch.schema.get_field_index("mask"),
                batch.field("mask"),
                pa.array(column[which]),
            )


def _align_batches_to_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Move the cuts between sorted batches to where a bucket ends."""
    unfinished = []
    for batch in batches:
        rows = pa.concat_batches([*unfinished, batch])
        last = find_run_boundaries(*(rows[name].to_numpy() for name in _BUCKET_KEY))[-2]
        yield rows.slice(0, last)
        unfinished = [rows.slice(last)]
    yield from unfinished


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Connect the close fingerprints of each bucket, with at most one link per entry."""
    for rows in _align_batches_to_buckets(batches):
        nodes = rows["fingerprint"].to_numpy()
        a = b = nodes[:0]
        for left, right in _find_close_pairs(rows, max_distance):
            a = np.concatenate([a, nodes[left]])
            b = np.concatenate([b, nodes[right]])
            if len(a) > 4 * len(nodes):
                a, b = contract_to_stars(a, b)
        yield pa.record_batch(list(contract_to_stars(a, b)), ["a", "b"])


def _find_close_pairs(
    rows: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each row with the one 1, 2, 3, ... places further on, for as long as its bucket lasts."""
    ring = np.array(_split_mask(_ALL_BITS, max_distance + 1))
    chains = np.bitwise_or.accumulate(
        [np.roll(ring, -step) for step in range(len(ring))]
    )
    prints = rows["fingerprint"].to_numpy()
    starts = rows["start"].to_numpy()
    bounds = find_run_boundaries(*(rows[name].to_numpy() for name in _BUCKET_KEY))
    bucket_end = np.repeat(bounds[1:], np.diff(bounds))
    active, gap = np.arange(len(prints)), 1
    while len(active := active[active + gap < bucket_end[active]]):
        left = active
        differing = prints[active] ^ prints[active + gap]
        for length in range(2, len(ring)):
            viable = _popcount(
                differing & chains[length - 1, starts[left]]
            ) <= length * max_distance // len(ring)
            left, differing = left[viable], differing[viable]
        left = left[_popcount(differing) <= max_distance]
        yield left, left + gap
        gap += 1


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
