"""Format conversations for training, merging those that begin alike into prefix trees.

A turn is written as `<turn>role<text>text</turn>`. Inside roles and texts a backslash is doubled, and one is put
after the `<` of anything that looks like a marker, so no content can end a turn and every text can be restored.

Sorted by their turns, conversations visit their prefix tree depth first. So the tree is built in one pass, and a
range shuffle spreads even an opening that most conversations share over many tasks. A conversation that opens
like no other is a tree by itself, and is spared that shuffle.
"""

import base64
import re
from collections.abc import Iterable, Iterator
from itertools import batched, takewhile
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.llm.arrays import cache_per_worker
from fleetgauge.operators.skew import join_lookup
from fleetgauge.sources.scratch import materialize

PREFIX_TREE_SCHEMA = """
    tree_id bigint, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, ancestors: array<struct<start: int, end: int>>, conversations: int>>,
    leaves array<struct<conv_id: bigint, node: int>>
"""
_DECODED_SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, loss_text string, formatted string"

_OPEN = "<turn>"
_TEXT = "<text>"
_CLOSE = "</turn>"
_NEEDS_ESCAPE_RE = re.compile(r"\\|<(?=turn>|text>|/turn>)")
_ESCAPED_CHAR_RE = re.compile(r"\\(.)", re.DOTALL)
_TURN_RE = re.compile(f"{_OPEN}(.*?){_TEXT}(.*?){_CLOSE}", re.DOTALL)
# The usual pre-token pattern of byte-level BPE vocabularies.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The encoder's time and stack grow fast with the length of an unbroken run, so longer ones are encoded in parts.
_LONG_RUN_RE = re.compile(r"(?<!\S)\S{10000,}|(?<!\s)\s{10000,}")
_RUN_CHUNK_CHARS = 10_000
_ROWS_PER_BATCH = 256

Turn = tuple[str, str]


def escape(text: str) -> str:
    return _NEEDS_ESCAPE_RE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED_CHAR_RE.sub(r"\1", text)


def build_prefix_trees(
    conversations: DataFrame,
    ranks_path: str,
    max_tokens: int = 8192,
    max_leaves: int = 1024,
    trained_role: str = "assistant",
) -> DataFrame:
    """Turn the rows `(conv_id, turn, role, text)` into training sequences, one per prefix tree. Runs a job.

    `ranks_path` is a byte-level BPE vocabulary in tiktoken's format. A tree's `input_ids` hold each turn once,
    depth first. `position_ids` count from the root, and `loss_mask` marks the texts of `trained_role`. Each
    of its `nodes` is a turn: its tokens attend to its `ancestors` intervals and causally to one another, and
    `conversations` says how many pass through it, to weigh its loss. `leaves` say where each one ends.

    A tree is closed at `max_leaves` conversations, or before it would pass `max_tokens`; the next one repeats
    the shared turns. A longer conversation is kept whole, and like a document is handled by one task.

    Rows go by `turn`, null last, then by role and text. Repeated rows are turns of their own. A null role or
    text is empty, null ids form one conversation, and an empty table gives no trees.
    """
    encoding = cache_per_worker(
        conversations.sparkSession, _load_encoding, Path(ranks_path).read_bytes()
    )
    schema = to_arrow_schema(StructType.fromDDL(PREFIX_TREE_SCHEMA))

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tree = _PrefixTree(encoding(), trained_role)
        for batch in batches:
            for conv_id, said in zip(batch["conv_id"].to_pylist(), batch["turns"]):
                turns = [(turn["role"], turn["text"]) for turn in said.as_py()]
                if len(tree.leaves) >= max_leaves or not tree.add(
                    conv_id, turns, max_tokens
                ):
                    yield tree.row()
                    tree = _PrefixTree(encoding(), trained_role)
                    tree.add(conv_id, turns, max_tokens)
        if tree.leaves:
            yield tree.row()

    said = "make_valid_utf8(coalesce(role, '')) AS role, make_valid_utf8(coalesce(text, '')) AS text"
    # As a struct, even a null id is a plain join key, so the joins below can use the shuffle of the grouping.
    rows = conversations.selectExpr(
        "struct(CAST(conv_id AS BIGINT) AS id) AS conversation",
        f"struct(turn IS NULL AS last, turn, {said}) AS said",
    )
    gathered = rows.groupBy("conversation").agg(
        expr("sort_array(collect_list(said)) AS turns")
    )
    sharing = _find_shared_prefix_conversations(rows)
    alone, merging = (
        gathered.join(sharing, "conversation", how).selectExpr(
            "conversation.id AS conv_id", "turns"
        )
        for how in ("anti", "semi")
    )
    # Hashes keep the sort keys short. They only bring equal turns together; merging compares the turns themselves.
    paths = merging.withColumn(
        "path", expr("transform(turns, said -> xxhash64(said.role, said.text))")
    )
    ordered = (
        paths.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .drop("path")
    )
    return ordered.union(alone).mapInArrow(
        lambda batches: _to_record_batches(trees(batches), schema), PREFIX_TREE_SCHEMA
    )


def decode_prefix_trees(trees: DataFrame, ranks_path: str) -> DataFrame:
    """What a model would see of each conversation, from the tokens and attention intervals of its tree alone.

    Returns `conv_id`, its `turns (role, text)`, the `loss_text` under the mask, and the `formatted` text.
    Raises if a conversation's position ids do not count up from 0.
    """
    encoding = cache_per_worker(
        trees.sparkSession, _load_encoding, Path(ranks_path).read_bytes()
    )
    schema = to_arrow_schema(StructType.fromDDL(_DECODED_SCHEMA))

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for tree in (tree for batch in batches for tree in batch.to_struct_array()):
            ids, positions, mask = (
                np.array(tree[name].values)
                for name in ("input_ids", "position_ids", "loss_mask")
            )
            for leaf in tree["leaves"].as_py():
                node = tree["nodes"][leaf["node"]].as_py()
                seen = np.concatenate(
                    [
                        np.arange(span["start"], span["end"])
                        for span in [*node["ancestors"], node]
                    ]
                )
                if not np.array_equal(positions[seen], np.arange(len(seen))):
                    raise ValueError(
                        f"The position ids of conversation {leaf['conv_id']} are not consecutive"
                    )
                formatted = encoding().decode(ids[seen].tolist())
                yield {
                    "conv_id": leaf["conv_id"],
                    "turns": [
                        (unescape(role), unescape(text))
                        for role, text in _TURN_RE.findall(formatted)
                    ],
                    "loss_text": unescape(
                        encoding().decode(ids[seen[mask[seen]]].tolist())
                    ),
                    "formatted": formatted,
                }

    return trees.mapInArrow(
        lambda batches: _to_record_batches(conversations(batches), schema),
        _DECODED_SCHEMA,
    )


def _find_shared_prefix_conversations(rows: DataFrame) -> DataFrame:
    """The conversations whose first turn, or one that ties with it, occurs first elsewhere. Shuffles only hashes."""
    hashed = rows.selectExpr(
        "conversation",
        "said.last",
        "said.turn",
        "xxhash64(said.role, said.text) AS opening",
    )
    place = F.rank().over(Window.partitionBy("conversation").orderBy("last", "turn"))
    openings = (
        hashed.withColumn("place", place)
        .where("place = 1")
        .select("conversation", "opening")
    )
    shared = openings.groupBy("opening").count().where("count > 1")
    return materialize(
        join_lookup(openings, shared, ["opening"], "semi").select("conversation")
    )


class _PrefixTree:
    """A prefix tree that takes conversations in sorted order, so each branches off the one before."""

    def __init__(self, encoding: tiktoken.Encoding, trained_role: str):
        self.encoding = encoding
        self.trained_role = trained_role
        self.input_ids = []
        self.position_ids = []
        self.loss_mask = []
        self.nodes, self.leaves = [], []
        self.last_turns: list[Turn] = []
        self.last_path: list[int] = []

    def add(self, conv_id: int, turns: list[Turn], max_tokens: int) -> bool:
        """Take the conversation if the tree is empty, or if it shares a turn and the rest fits."""
        shared = sum(takewhile(bool, map(tuple.__eq__, turns, self.last_turns)))
        if self.leaves and not shared:
            return False
        new = [self._encode(*turn) for turn in turns[shared:]]
        if (
            self.leaves
            and new
            and len(self.input_ids) + sum(len(ids) for ids, _ in new) > max_tokens
        ):
            return False
        path = self.last_path[:shared]
        for ids, mask in new:
            self._append(ids, mask, self.nodes[path[-1]] if path else None)
            path.append(len(self.nodes) - 1)
        for node in path:
            self.nodes[node]["conversations"] += 1
        self.leaves.append((conv_id, path[-1]))
        self.last_turns, self.last_path = turns, path
        return True

    def row(self) -> dict:
        """The finished tree, named after its first conversation."""
        names = ("input_ids", "position_ids", "loss_mask", "nodes", "leaves")
        return {
            "tree_id": self.leaves[0][0],
            **{name: getattr(self, name) for name in names},
        }

    def _encode(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        """The text is encoded apart from its markers, so that no token straddles the edge of the loss mask."""
        parts = _OPEN + escape(role) + _TEXT, escape(text), _CLOSE
        head, body, tail = (_tokenize(self.encoding, part) for part in parts)
        return head + body + tail, [False] * len(head) + [
            role == self.trained_role
        ] * len(body) + [False] * len(tail)

    def _append(self, ids: list[int], mask: list[bool], parent: dict | None) -> None:
        ancestors, position = [], 0
        if parent:
            ancestors = list(parent["ancestors"])
            position = self.position_ids[parent["end"] - 1] + 1
            adjoining = ancestors and ancestors[-1][1] == parent["start"]
            ancestors.append(
                (ancestors.pop()[0] if adjoining else parent["start"], parent["end"])
            )
        start = len(self.input_ids)
        self.nodes.append(
            {
                "start": start,
                "end": start + len(ids),
                "ancestors": ancestors,
                "conversations": 0,
            }
        )
        self.input_ids += ids
        self.position_ids += range(position, position + len(ids))
        self.loss_mask += mask


def _load_encoding(ranks_file: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks_file.splitlines())
    }
    return tiktoken.Encoding(
        "chat", pat_str=_PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _tokenize(encoding: tiktoken.Encoding, text: str) -> list[int]:
    if len(text) < _RUN_CHUNK_CHARS:
        return encoding.encode_ordinary(text)
    cuts = [
        cut
        for run in _LONG_RUN_RE.finditer(text)
        for cut in range(run.start() + _RUN_CHUNK_CHARS, run.end(), _RUN_CHUNK_CHARS)
    ]
    parts = (text[start:end] for start, end in zip([0, *cuts], [*cuts, len(text)]))
    return [token for part in parts for token in encoding.encode_ordinary(part)]


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(some), schema)
