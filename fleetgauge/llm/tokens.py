"""Count tokens exactly, while encoding only a small share of the text.

A pre-token is a run of spaces with the word that follows it. No piece of the vocabulary reaches across two
of them, so a text has as many tokens as its pre-tokens together. Frequent pre-tokens are found in a broadcast
hash table, and the others in a cache that each worker fills by encoding them. No pre-token is shuffled.
"""

import os
import re
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from fleetgauge.llm.arrays import (
    TEXT_BYTES_EXPR,
    get_binary_buffers,
    dictionary_encode_slices,
    lengths_to_offsets,
    cache_per_worker,
    splitmix64,
    split_batches_by_bytes,
)
from fleetgauge.llm.sampling import sample_by_key

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_CHUNK_BYTES = 2 << 20
_SAMPLE_TASKS = 4
_ENCODE_BATCH_SIZE = 4096
# The longest pre-tokens that the table and the caches hold.
_KEY_BYTES, _CACHED_BYTES = 15, 64


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that `TOKENIZER_DIR` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def count_tokens(
    documents: DataFrame,
    model_path: str,
    table_entries: int = 262_144,
    cache_entries: int = 500_000,
    sample_documents: int = 20_000,
) -> DataFrame:
    """Return `doc_id, n_bytes, n_tokens` for each row of `(doc_id, text)`. Runs jobs.

    `model_path` is a SentencePiece BPE model, which only the submitting machine needs. No begin or end token
    is counted. The table takes the most frequent pre-tokens of `sample_documents` documents; the three
    sizes affect speed and memory, never a count.

    A null text is empty and has no tokens. Texts of any length are counted whole. Repeated rows and null ids
    get a row each, and an empty table gives none.
    """
    model = Path(model_path).read_bytes()
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    _validate_separable_model(encoder)
    texts = documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", TEXT_BYTES_EXPR)
    frequent = _find_frequent_pre_tokens(
        sample_by_key(texts, "doc_id", sample_documents), table_entries
    )
    table = _build_hash_table(
        frequent,
        np.array(_encoded_lengths(encoder, frequent.to_numpy(zero_copy_only=False))),
    )
    worker_lookup = cache_per_worker(
        documents.sparkSession, _TwoTierLookup, model, *table, cache_entries
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches, _CHUNK_BYTES):
            whole = chunk["text"].to_pylist()
            indices, different, text_bounds = _pre_tokenize(whole)
            n_tokens = np.diff(
                lengths_to_offsets(worker_lookup().lengths(different)[indices])[
                    text_bounds
                ]
            )
            n_bytes = np.fromiter(map(len, whole), np.int64)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return texts.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")


class _TwoTierLookup:
    """The token counts of pre-tokens: from the shared table, else from this worker's cache, else by encoding."""

    def __init__(
        self,
        model: bytes,
        slot_keys: np.ndarray,
        slot_lengths: np.ndarray,
        cache_entries: int,
    ):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.slot_keys = slot_keys
        self.slot_lengths = slot_lengths
        self.cache: dict[bytes, int] = {}
        self.cache_entries = cache_entries

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        lengths = self._from_table(_pack_keys(pre_tokens))
        missed = np.flatnonzero(lengths == 0)
        lengths[missed] = self._from_cache(
            pre_tokens.take(missed).to_numpy(zero_copy_only=False)
        )
        return lengths

    def _from_table(self, keys: np.ndarray) -> np.ndarray:
        """Probe for all keys at once, each until it meets itself or an empty slot. A miss gives 0."""
        lengths = np.zeros(len(keys), np.int64)
        waiting = np.arange(len(keys))
        slots = _hash_to_slots(keys, len(self.slot_keys))
        while len(waiting):
            found = (self.slot_keys[slots] == keys[waiting]).all(axis=1)
            lengths[waiting[found]] = self.slot_lengths[slots[found]]
            onward = ~found & (self.slot_lengths[slots] > 0)
            waiting = waiting[onward]
            slots = (slots[onward] + 1) % len(self.slot_keys)
        return lengths

    def _from_cache(self, pre_tokens: np.ndarray) -> np.ndarray:
        lengths = np.array(
            [self.cache.get(pre_token, 0) for pre_token in pre_tokens], np.int64
        )
        unknown = pre_tokens[lengths == 0]
        lengths[lengths == 0] = encoded = _encoded_lengths(self.encoder, unknown)
        if len(self.cache) + len(unknown) > self.cache_entries:
            self.cache.clear()
        self.cache.update(
            entry for entry in zip(unknown, encoded) if len(entry[0]) <= _CACHED_BYTES
        )
        return lengths


def _validate_separable_model(encoder: sentencepiece.SentencePieceProcessor) -> None:
    """Refuse a model whose counts would not add up over pre-tokens."""
    probe = "A  \N{LATIN SMALL LIGATURE FI}\t\N{NO-BREAK SPACE}\n "
    keeps_text = encoder.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
    pieces = encoder.id_to_piece(list(range(len(encoder))))
    if not keeps_text or any(
        map(re.compile(f"[^{_SPACE_MARK}]{_SPACE_MARK}").search, pieces)
    ):
        raise ValueError(
            "The model must leave text unnormalized and have no piece that spans two words"
        )


def _pre_tokenize(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """All pre-tokens as indices into the different ones, and the bounds of each text among them."""
    # The model puts a space before a text, and does not tell its own mark from a space.
    spaced = [
        b" " + text.replace(_SPACE_MARK.encode(), b" ") if text else b""
        for text in texts
    ]
    data = b"".join(spaced)
    text_offsets = lengths_to_offsets([len(text) for text in spaced])
    space = np.frombuffer(data, np.uint8) == ord(" ")
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = space[1:] & ~space[:-1]
    cuts[text_offsets] = True
    offsets = np.flatnonzero(cuts)
    return *dictionary_encode_slices(data, offsets), np.searchsorted(
        offsets, text_offsets
    )


def _encoded_lengths(
    encoder: sentencepiece.SentencePieceProcessor, pre_tokens: np.ndarray
) -> list[int]:
    """The model adds the first space itself, except to an empty text; a lone space is one token."""
    blocks = batched((pre_token[1:] for pre_token in pre_tokens), _ENCODE_BATCH_SIZE)
    return [
        len(ids) or 1
        for words in blocks
        for ids in encoder.encode(list(words), num_threads=1)
    ]


def _find_frequent_pre_tokens(sample: DataFrame, entries: int) -> pa.Array:
    """About the `entries` most frequent short pre-tokens of a sample. A few tasks each report as many at most."""
    none = pa.schema({"pre_token": pa.binary(), "count": pa.int64()}).empty_table()

    def most_frequent(counts: pa.Table) -> pa.Table:
        encoded = counts["pre_token"].combine_chunks().dictionary_encode()
        totals = np.bincount(
            encoded.indices.to_numpy(), counts["count"].to_numpy()
        ).astype(np.int64)
        best = np.argsort(-totals)[:entries]
        return pa.table(
            [encoded.dictionary.take(best), totals[best]], schema=none.schema
        )

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = none
        for chunk in split_batches_by_bytes(batches, _CHUNK_BYTES):
            indices, different, _ = _pre_tokenize(chunk["text"].to_pylist())
            counts = pa.table([different, np.bincount(indices)], schema=none.schema)
            short = counts.filter(
                pc.less_equal(pc.binary_length(different), _KEY_BYTES)
            )
            seen = most_frequent(pa.concat_tables([seen, short]))
        yield from seen.to_batches()

    reported = (
        sample.repartition(_SAMPLE_TASKS)
        .mapInArrow(report, "pre_token binary, count bigint")
        .toArrow()
    )
    return most_frequent(reported)["pre_token"].cast(pa.large_binary()).combine_chunks()


def _pack_keys(pre_tokens: pa.Array) -> np.ndarray:
    """Two 64-bit words per pre-token: its bytes, padded, and its length. A longer one matches no stored key."""
    data, offsets = get_binary_buffers(pre_tokens)
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES + 1)), _KEY_BYTES + 1)[
        offsets[:-1]
    ]
    keys *= np.arange(_KEY_BYTES + 1) < sizes[:, None]
    keys[:, _KEY_BYTES] = sizes
    return keys.view(np.uint64)


def _hash_to_slots(keys: np.ndarray, slots: int) -> np.ndarray:
    return (splitmix64(splitmix64(keys[:, 0]) + keys[:, 1]) % slots).astype(np.int64)


def _build_hash_table(
    pre_tokens: pa.Array, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """An open-addressing table of 17 bytes a slot, less than half full. A length of 0 marks an empty slot."""
    keys = _pack_keys(pre_tokens)
    size = 2 * len(pre_tokens) + 1
    slot_keys = np.zeros((size, 2), np.uint64)
    slot_lengths = np.zeros(size, np.uint8)
    waiting = np.arange(len(keys))
    slots = _hash_to_slots(keys, size)
    while len(waiting):
        wanted, first = np.unique(slots, return_index=True)
        placed = first[slot_lengths[wanted] == 0]
        slot_keys[slots[placed]], slot_lengths[slots[placed]] = (
            keys[waiting[placed]],
            lengths[waiting[placed]],
        )
        waiting = np.delete(waiting, placed)
        slots = (np.delete(slots, placed) + 1) % size
    return slot_keys, slot_lengths
