"""Score texts for toxicity with a linear classifier over character n-grams.

A hashed n-gram gives two features, each scaled by its own naive Bayes log-count ratio: whether it occurs in the
text, and whether it recurs in any stretch of it. Neither is diluted by length, so one passage counts in a long text.
Recurrence tells abuse from a stray match, where a harmless word can share the stem of an insult.
See Wang and Manning, "Baselines and Bigrams: Simple, Good Sentiment and Topic Classification" (2012).
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    log,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StructType

from fleetgauge.llm.arrays import (
    TEXT_BYTES_EXPR,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
)
from fleetgauge.llm.sampling import sample_by_key
from fleetgauge.sources.scratch import materialize, materialize_with_count, release

_NGRAM_ORDERS = (3, 4, 5, 6)
# A feature's number is twice its n-gram's hash, plus one for recurrence.
_HASH_BITS = 22
_NUM_FEATURES = 2 << _HASH_BITS
# An n-gram recurs if, in some stretch of the text, it comes at least twice and at least once in so many characters.
_RECURRENCE_SPAN = 1000
# A hit is an n-gram's hash, followed by so many bits for where it starts.
_POSITION_BITS = 40
_CHUNK_BYTES = 64 << 10
_TRAINING_ROWS_PER_TASK = 8000
# The chi-squared values from which a feature is taken to differ between the classes by more than chance: one in
# 100,000 and one in 1,000. Occurrence has the stricter bar, because chance findings add up in a long text.
_SIGNIFICANT_OCCURRENCE = 19.51
_SIGNIFICANT_RECURRENCE = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """Features in ascending order, what each adds to the log-odds of a text, and the log-odds without any."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str = "text") -> Column:
        """The probability that a whole text, of any length, is toxic. Null scores like an empty text."""

        @arrow_udf("double")
        def toxicity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            find = _make_feature_extractor(self.features)
            for texts in columns:
                margins = [np.empty(0)]
                for chunk in split_batches_by_bytes(
                    [pa.record_batch({"text": texts})], _CHUNK_BYTES
                ):
                    rows, found = find(chunk["text"])
                    margins.append(
                        np.bincount(rows, self.weights[found], len(chunk))
                        + self.intercept
                    )
                yield pa.array(np.exp(-np.logaddexp(0, -np.concatenate(margins))))

        return toxicity(coalesce(text, lit("")).cast("binary"))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    max_features: int = 4000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Learn from the documents `(doc_id, text)` that have `labels (doc_id, toxic)` of 0 or 1. Runs jobs.

    A repeatable sample of at most `max_training_rows` labelled ids is used, with their whole texts. The
    `max_features` features that tell the classes apart best enter a logistic regression, whose coefficients
    are held back by an elastic net of strength `penalty`, in units of one text's loss.

    Other labels and null ids are ignored. An id with several labels is toxic if any says so, and a repeated
    document counts each time. Null texts are empty. Without examples of both classes, as for empty tables,
    every text gets the same score: the smoothed share of toxic examples.
    """
    known = labels.where("doc_id IS NOT NULL AND CAST(toxic AS INT) IN (0, 1)").groupBy(
        "doc_id"
    )
    known = known.agg(expr("double(max(CAST(toxic AS INT))) AS label"))
    chosen = sample_by_key(
        known.join(documents.select("doc_id"), "doc_id", "semi"),
        "doc_id",
        max_training_rows,
    )
    labelled = documents.selectExpr("doc_id", TEXT_BYTES_EXPR).join(
        broadcast(chosen), "doc_id"
    )
    examples, count = materialize_with_count(labelled.drop("doc_id"))
    model = _fit_model(
        examples.coalesce(max(1, math.ceil(count / _TRAINING_ROWS_PER_TASK))),
        max_features,
        penalty,
    )
    release(examples)
    return model


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows, with all their columns, whose `text` scores below the threshold. Nothing is shuffled."""
    return documents.where(model.score() < threshold)


def _fit_model(examples: DataFrame, max_features: int, penalty: float) -> ToxicityModel:
    n_toxic, n_clean = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    features, ratios = _log_count_ratios(examples, n_toxic, n_clean, max_features)
    if not len(features):
        return ToxicityModel(
            features, ratios, math.log((n_toxic + 0.5) / (n_clean + 1))
        )
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _make_feature_extractor(features)
        for chunk in split_batches_by_bytes(batches, 4 * _CHUNK_BYTES):
            rows, found = find(chunk["text"])
            bounds = lengths_to_offsets(np.bincount(rows, minlength=len(chunk))).astype(
                np.int32
            )
            sparse = [
                np.zeros(len(chunk), np.int8),
                np.full(len(chunk), len(features), np.int32),
                pa.ListArray.from_arrays(bounds, found.astype(np.int32)),
                pa.ListArray.from_arrays(bounds, ratios[found]),
            ]
            vectors = pa.StructArray.from_arrays(sparse, vector_type.names).cast(
                vector_type
            )
            yield pa.record_batch({"label": chunk["label"], "features": vectors})

    matrix = examples.mapInArrow(
        scaled, StructType().add("label", DoubleType()).add("features", VectorUDT())
    )
    # Standardizing the features would undo their scaling.
    regression = LogisticRegression(
        regParam=penalty / (n_toxic + n_clean),
        elasticNetParam=0.1,
        standardization=False,
        maxIter=60,
    )
    stored = materialize(matrix)
    fitted = regression.fit(stored)
    release(stored)
    weights = fitted.coefficients.toArray() * ratios
    return ToxicityModel(
        features[weights != 0], weights[weights != 0], fitted.intercept
    )


def _log_count_ratios(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """The most telling features, and the log ratio of the smoothed shares of toxic and clean texts with each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _NUM_FEATURES, np.int32)
        for chunk in split_batches_by_bytes(batches, _CHUNK_BYTES):
            rows, found = _extract_features(chunk["text"])
            np.add.at(
                counts,
                2 * found + chunk["label"].to_numpy().astype(np.int64)[rows],
                np.int32(1),
            )
        clean, toxic = counts[::2], counts[1::2]
        seen = np.flatnonzero(np.logical_or(clean, toxic))
        yield pa.record_batch(
            {"feature": seen, "toxic": toxic[seen], "clean": clean[seen]}
        )

    counted = examples.mapInArrow(
        count, "feature bigint, toxic int, clean int"
    ).groupBy("feature")
    toxic = F.sum("toxic").cast("double")
    clean = F.sum("clean").cast("double")
    total = n_toxic + n_clean
    spread = (toxic + clean) * (total - toxic - clean) * n_toxic * n_clean
    scored = counted.agg(
        try_divide(total * (toxic * n_clean - clean * n_toxic) ** 2, spread).alias(
            "chi_squared"
        ),
        log((toxic + 1) / (n_toxic + 2) / ((clean + 1) / (n_clean + 2))).alias("ratio"),
    )
    significant = when(col("feature") % 2 == 0, _SIGNIFICANT_OCCURRENCE).otherwise(
        _SIGNIFICANT_RECURRENCE
    )
    telling = scored.where(col("chi_squared") >= significant).orderBy(
        desc("chi_squared"), "feature"
    )
    best = telling.limit(limit).toArrow().sort_by("feature")
    return best["feature"].to_numpy(), best["ratio"].to_numpy()


def _make_feature_extractor(
    features: np.ndarray,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Like `_features_of`, but for these ascending features alone, which are given by their places."""
    wanted = np.zeros(1 << _HASH_BITS, bool)
    wanted[features // 2] = True

    def find(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows, found = _extract_features(texts, wanted)
        places = np.searchsorted(features, found, "right") - 1
        known = features[places] == found
        return rows[known], places[known]

    return find


def _extract_features(
    texts: pa.Array, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a row and one of its features, in order; with `wanted`, only for the hashes that it flags."""
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    lengths = np.array([len(text) for text in padded])
    ends = np.cumsum(lengths)
    row_of = np.repeat(np.arange(len(padded)), lengths)
    hits = []
    for order, hashes in _hash_ngrams("".join(padded)):
        starts = (
            np.arange(len(hashes)) if wanted is None else np.flatnonzero(wanted[hashes])
        )
        starts = starts[starts + order <= ends[row_of[starts]]]
        hits.append((hashes[starts].astype(np.int64) << _POSITION_BITS) + starts)
    hits = np.sort(np.concatenate(hits))
    pairs = (row_of[hits & ((1 << _POSITION_BITS) - 1)] << _HASH_BITS) + (
        hits >> _POSITION_BITS
    )
    again = np.diff(pairs, prepend=-1) == 0
    # Any stretch that is dense enough holds two successive hits that are so by themselves.
    close = again & (np.diff(hits, prepend=0) < 2 * _RECURRENCE_SPAN)
    recurring = pairs[close]
    recurring = recurring[np.diff(recurring, prepend=-1) != 0]
    return np.divmod(
        np.sort(np.concatenate([2 * pairs[~again], 2 * recurring + 1])), _NUM_FEATURES
    )


def _hash_ngrams(text: str) -> Iterable[tuple[int, np.ndarray]]:
    """For each order, the hash of the n-gram at each character. Line ends and other controls read as spaces."""
    characters = np.maximum(np.frombuffer(text.encode("utf-32-le"), "<u4"), ord(" "))
    state = np.zeros(len(characters) + 1, np.uint32)
    for order in range(1, max(_NGRAM_ORDERS) + 1):
        state = (state[:-1] ^ (state[:-1] >> 15) ^ characters[order - 1 :]) * 0x9E3779B1
        if order in _NGRAM_ORDERS:
            yield order, (state >> (32 - _HASH_BITS)).view(np.int32)
