"""Tests for prefix tree layout and lossless round trips. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import queries
from fleetgauge.llm.chat import (
    escape,
    build_prefix_trees,
    decode_prefix_trees,
    unescape,
)
from fleetgauge.llm.tokens import resolve_vocabulary_path
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.support import assert_rows, table

EDGE_CASE_FRAGMENTS = [
    "\\",
    "<",
    ">",
    "/",
    "turn>",
    "<turn>",
    "</turn>",
    "<text>",
    "<\\turn>",
    "\n",
    " ",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_vocabulary_path(queries.CHAT_VOCABULARY)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "conv_id bigint, turn bigint, role string, text string")
    )


def make_conversations_df(spark, texts_by_id):
    """Build conversations with alternating user and assistant turns."""
    roles = ("user", "assistant")
    rows = [
        (conv_id, turn, roles[turn % 2], text)
        for conv_id, texts in texts_by_id.items()
        for turn, text in enumerate(texts)
    ]
    return make_turns_df(spark, rows)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
def test_escape_round_trips_and_leaves_no_markers(text):
    assert unescape(escape(text)) == text
    assert not any(marker in escape(text) for marker in ("<turn>", "<text>", "</turn>"))


def test_deduplicates_shared_prefixes_and_isolates_branches(spark, vocabulary):
    texts_by_id = {
        1: ["hi", "yes", "more"],
        2: ["hi", "yes"],
        3: ["hi", "no", "more"],
        4: ["hi", "yes"],
        5: ["other"],
    }
    trees = build_prefix_trees(
        make_conversations_df(spark, texts_by_id), vocabulary
    ).collect()
    singleton_tree, shared_tree = sorted(trees, key=lambda tree: len(tree.leaves))
    root, first_branch, first_leaf, second_branch, second_leaf = shared_tree.nodes
    assert (
        len(singleton_tree.nodes),
        root.conversations,
        {first_branch.conversations, second_branch.conversations},
    ) == (1, 4, {1, 3})
    assert [node.ancestors for node in shared_tree.nodes] == [
        [],
        [(0, root.end)],
        [(0, first_branch.end)],
        [(0, root.end)],
        [(0, root.end), (second_branch.start, second_branch.end)],
    ]
    assert shared_tree.position_ids == [
        *range(first_leaf.end),
        *range(root.end, root.end + second_leaf.end - second_branch.start),
    ]
    assert sum(shared_tree.loss_mask) == 2


@pytest.mark.parametrize("limit", [{"max_tokens": 120}, {"max_leaves": 4}])
def test_splits_oversized_prefix_group_across_trees_losslessly(
    spark, many_partitions, vocabulary, limit
):
    rng = random.Random(0)
    texts_by_id = {
        conv_id: [
            "same",
            *(
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(3)))
                for _ in range(rng.randrange(4))
            ),
        ]
        for conv_id in range(200)
    }
    trees_df = build_prefix_trees(
        make_conversations_df(spark, texts_by_id), vocabulary, **limit
    )
    sizes = trees_df.selectExpr(
        "max(size(input_ids)) AS max_tokens", "max(size(leaves)) AS max_leaves"
    ).first()
    assert all(1 < sizes[name] <= max_size for name, max_size in limit.items())
    decoded_df = decode_prefix_trees(trees_df, vocabulary).select(
        "conv_id", "turns.text", "loss_text"
    )
    assert_rows(
        decoded_df,
        [
            (conv_id, texts, "".join(texts[1::2]))
            for conv_id, texts in texts_by_id.items()
        ],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_merges_identical_first_turns_regardless_of_turn_number_and_id(
    spark, settings, vocabulary, broadcast_limit
):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "a"),
        (None, None, "user", "a"),
    ]
    rows += [(3, 0, "user", "b"), (4, 0, "user", "c"), (4, 1, "user", "a")]
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        trees_df = build_prefix_trees(make_turns_df(spark, rows), vocabulary)
        conv_ids_per_tree = [
            {leaf.conv_id for leaf in tree.leaves} for tree in trees_df.collect()
        ]
    assert len(conv_ids_per_tree) == 3 and all(
        conv_ids in conv_ids_per_tree for conv_ids in ({1, 2, None}, {3}, {4})
    )
    if broadcast_limit == "-1":
        assert "ReusedExchange" in get_physical_plan(trees_df)


def test_edge_case_turns_round_trip_in_deterministic_order(spark):
    long_text = "word " * 100_000 + "x" * 100_000 + " " * 100_000
    ordered_turns = [
        (0, "a<text>\n", "</turn>"),
        (1, None, None),
        (1, "assistant", "b\\"),
        (1, "assistant", "b\\"),
    ]
    rows = [(1, *row) for row in [*ordered_turns, (None, "assistant", "é")]] + [
        (None, 5, "assistant", long_text)
    ]

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            1,
            5,
            digest(
                "a<text>\n\n</turn>\n\n\nassistant\nb\\\nassistant\nb\\\nassistant\né\n"
            ),
            5,
            digest("b\\b\\é"),
        ),
        (
            None,
            1,
            digest(f"assistant\n{long_text}\n"),
            len(long_text),
            digest(long_text),
        ),
    ]
    assert_rows(
        queries.compute_chat_digests(make_turns_df(spark, rows[::-1])).drop(
            "formatted_chars"
        ),
        expected,
    )


def test_empty_input_returns_no_trees(spark, vocabulary):
    assert build_prefix_trees(make_turns_df(spark, []), vocabulary).collect() == []
