"""Extract the main text of web pages as their maximum-scoring subsequence.

Words score above zero and tags below, so the stretch of a page with the highest total is the one that is dense
in prose and poor in layout. The scores are naive Bayes log-likelihood ratios from labelled pages. See Pasternack
and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation" (2009).
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from fleetgauge.llm.markup import (
    INLINE_TAGS,
    PROSE_TAGS,
    Page,
    Token,
    tokens_to_text,
    parse_page,
)
from fleetgauge.llm.sampling import sample_by_key

# A feature is a zone and a symbol. The zone tells where a token lies relative to the best landmark that its page
# has. A labelled page counts under each of its landmarks and under none, so it also teaches about poorer pages.
Feature = tuple[str, str]

_ZONES = ("in article", "beside article", "in headed", "beside headed", "anywhere")
_LAYOUT_TAGS = frozenset(
    "article body center div head header html main section table".split()
)
_KNOWN_TAGS = INLINE_TAGS | PROSE_TAGS | _LAYOUT_TAGS
_WORD, _LINK_WORD, _OTHER_TAG = "#word", "#link word", "#other tag"
# The weight nearest to zero, in words: it keeps every sign strict.
_WEIGHT_EPSILON = 0.001
_HTML_SOURCE_EXPR = "make_valid_utf8(coalesce(html, ''))"


def extract_main_text(weights: Mapping[Feature, float], html: str = "html") -> Column:
    """The main text of a whole page of any length: a line per block, with character references decoded.

    A null page, or one without words, gives empty text. Of regions that score the same, the first wins.
    """

    @arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(source.as_py(), weights) for source in pages],
            pa.string(),
        )

    return extracted(make_valid_utf8(coalesce(html, lit(""))))


def extract_page_text(source: str, weights: Mapping[Feature, float]) -> str:
    """`main_text` for one page."""
    page = parse_page(source)
    first, end = find_max_score_region(
        [weights[feature] * times for feature, times in next(_readings(page))]
    )
    return tokens_to_text(page.tokens[first:end])


def find_max_score_region(scores: Sequence[float]) -> tuple[int, int]:
    """The bounds of the first contiguous region with the highest total, in one scan; empty if none is positive."""
    best, region = 0.0, (0, 0)
    total, first = 0.0, 0
    for end, score in enumerate(scores, 1):
        total += score
        if total <= 0:
            total, first = 0.0, end
        elif total > best:
            best, region = total, (first, end)
    return region


def label_by_markup(pages: DataFrame, max_pages: int = 5000) -> DataFrame:
    """Labelled pages for `fit_weights` where none were labelled by hand: those that declare their article.

    They come from a repeatable sample of at most `max_pages` ids of `(page_id, html)`. Runs a job.
    """

    @arrow_udf("array<int>")
    def declared(sources: pa.Array) -> pa.Array:
        articles = (parse_page(source.as_py()).article for source in sources)
        return pa.array(
            [[at.start, at.stop] if at else None for at in articles],
            pa.list_(pa.int32()),
        )

    sample = sample_by_key(pages, "page_id", max_pages).selectExpr(
        f"{_HTML_SOURCE_EXPR} AS html"
    )
    labelled = sample.withColumn("article", declared("html"))
    return labelled.selectExpr(
        "html", "article[0] AS content_start", "article[1] AS content_end"
    )


def fit_weights(labelled: DataFrame) -> dict[Feature, float]:
    """Learn the scores from pages `(html, content_start, content_end)`. Runs a job.

    The two offsets, in code points, enclose the main content. Pages where one is null are ignored. What the
    pages give no evidence on, which for an empty table is everything, keeps a default score.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for row in (
            row.as_py()
            for batch in batches
            for row in batch.drop_null().to_struct_array()
        ):
            seen.update(
                _count_labelled_features(
                    parse_page(row["html"]),
                    range(row["content_start"], row["content_end"]),
                )
            )
        if seen:
            yield pa.record_batch(
                [*zip(*seen), list(seen.values())],
                ["zone", "symbol", "content", "times"],
            )

    pages = labelled.selectExpr(
        f"{_HTML_SOURCE_EXPR} AS html", "content_start", "content_end"
    )
    counts = pages.mapInArrow(
        count, "zone string, symbol string, content boolean, times bigint"
    )
    # At most two rows for each of the few hundred features.
    rows = counts.groupBy("zone", "symbol", "content").sum("times").collect()
    return _compute_weights(
        Counter(
            {(zone, symbol, content): times for zone, symbol, content, times in rows}
        )
    )


def _compute_weights(seen: Counter) -> dict[Feature, float]:
    """Log-likelihood ratios in units of a plain word's, held to the sign and range that suit each symbol."""
    totals = Counter()
    for (zone, _, content), times in seen.items():
        totals[content] += times * (zone == "anywhere")

    def ratio(zone: str, symbol: str) -> float:
        content, other = (
            seen[zone, symbol, side] / totals[side] + 1 / totals.total()
            for side in (True, False)
        )
        return math.log(content / other)

    trained = totals[True] and totals[False]
    unit = max(ratio("anywhere", _WORD), 0.1) if trained else 1
    weights = {}
    for zone in _ZONES:
        for symbol in (*_KNOWN_TAGS, _OTHER_TAG, _WORD, _LINK_WORD):
            low, default, high = _get_weight_bounds(zone, symbol)
            known = trained and seen[zone, symbol, True] + seen[zone, symbol, False]
            weights[zone, symbol] = (
                min(max(ratio(zone, symbol) / unit, low), high) if known else default
            )
    return weights


def _get_weight_bounds(zone: str, symbol: str) -> tuple[float, float, float]:
    """The lowest, default and highest score.

    Tags that any text may hold stay cheap even if the labelled articles happen to lack them.
    """
    if (
        symbol == _LINK_WORD
        and zone != "in article"
        or symbol == _WORD
        and zone == "beside article"
    ):
        return _WEIGHT_EPSILON, _WEIGHT_EPSILON, 1.0
    if symbol in (_WORD, _LINK_WORD):
        return (0.1, 0.1, 1.0) if zone == "beside headed" else (1.0, 1.0, 2.0)
    lowest = -0.5 if symbol in INLINE_TAGS else -2.0 if symbol in PROSE_TAGS else -12.0
    return (
        lowest,
        {"in": -_WEIGHT_EPSILON, "anywhere": lowest / 4, "beside": lowest}[
            zone.split()[0]
        ],
        -_WEIGHT_EPSILON,
    )


def _readings(page: Page) -> Iterator[list[tuple[Feature, int]]]:
    """Each token's feature and how often it counts: relative to each landmark, the best first, and then to none."""
    symbols = [_get_symbol_and_count(token) for token in page.tokens]
    for name, offsets in (("article", page.article), ("headed", page.headed)):
        if offsets:
            zones = (
                f"in {name}" if token.offset in offsets else f"beside {name}"
                for token in page.tokens
            )
            yield [
                ((zone, symbol), times) for zone, (symbol, times) in zip(zones, symbols)
            ]
    yield [(("anywhere", symbol), times) for symbol, times in symbols]


def _get_symbol_and_count(token: Token) -> tuple[str, int]:
    """A tag counts once, and a stretch of text once per word."""
    if token.tag:
        return token.tag if token.tag in _KNOWN_TAGS else _OTHER_TAG, 1
    return _LINK_WORD if token.in_link else _WORD, token.words


def _count_labelled_features(page: Page, content: range) -> Counter:
    """How often each zone and symbol occurs in the content and outside it."""
    seen = Counter()
    for reading in _readings(page):
        for token, (feature, times) in zip(page.tokens, reading):
            seen[*feature, token.offset in content] += times
    return seen
