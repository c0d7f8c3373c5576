"""Format conversations as prefix trees so that shared turns are computed once.

Conversations with a common prefix, such as the same system prompt or several answers to one
question, are packed depth first into one token sequence. Position ids and attention intervals
ensure that each token has exactly the context it would have in its own conversation.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobloom.llm.chat_template import encode, parse_turns, render_turn, unescape
from jobloom.llm.columns import sanitise_text
from jobloom.operators.balance import Lookup
from jobloom.sources.storage import RollingCheckpoint

TRAINED_ROLE = "assistant"

_SEQUENCE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, parent: int, n_conversations: int,
                       ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: {id_type}, last_node: int>>
"""
_CONVERSATION_SCHEMA = """
    conv_id {id_type}, formatted string, turns array<struct<role: string, text: string>>,
    loss_text string
"""
# A tree whose size in bytes exceeds this multiple of max_tokens may be split across tasks.
_OVERSIZE_BYTES_PER_TOKEN = 16
_BATCH_SIZE = 64


def format_chat_trees(
    turns: DataFrame, tokenizer: tiktoken.Encoding, max_tokens: int = 8192
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per token sequence.

    - ``token_ids``: a prefix tree of turns, in depth-first order.
    - ``position_ids``: each token's position in its own conversation.
    - ``loss_mask``: true for tokens of assistant text.
    - ``nodes``: the turns. A node's tokens span ``start`` to ``end`` (exclusive). They attend to
      each other causally, and to all tokens in the ``ancestors`` intervals. ``parent`` is the
      parent node's index, and ``n_conversations`` is the weight that compensates for merging.
    - ``conversations``: each ``conv_id`` with the ``last_node`` of its path.

    A tree with more than ``max_tokens`` tokens or conversations is split into multiple sequences,
    each repeating the ancestors it needs; large trees are distributed across tasks. Conversations
    are never truncated, so one that exceeds the limit on its own produces a longer sequence.

    A null role or text is treated as empty, and null is a valid id. Turns are ordered by ``turn``,
    nulls first, then by role and text; duplicate rows are kept as repeated turns. Other columns are
    ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA.format(id_type=id_type))
    tokenizer_bc = turns.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _pack_sequences(_rows(batches), tokenizer_bc.value, max_tokens), schema
        )

    return _order_depth_first(turns, _OVERSIZE_BYTES_PER_TOKEN * max_tokens).mapInArrow(
        pack_partition, schema
    )


def decode_conversations(
    sequences: DataFrame, tokenizer: tiktoken.Encoding
) -> DataFrame:
    """Decode each conversation from the tokens that its last turn can attend to.

    Returns ``conv_id``, the ``formatted`` text, the unescaped ``turns``, and ``loss_text``, the
    text selected by the loss mask.
    """
    id_type = sequences.schema["conversations"].dataType.elementType["conv_id"].dataType
    schema = StructType.fromDDL(
        _CONVERSATION_SCHEMA.format(id_type=id_type.simpleString())
    )
    tokenizer_bc = sequences.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded_rows = (
            row
            for tree in _iter_trees(batches)
            for row in _decode_tree(tree, tokenizer_bc.value)
        )
        return _to_record_batches(decoded_rows, schema)

    input_df = sequences.select("token_ids", "loss_mask", "nodes", "conversations")
    return input_df.mapInArrow(decode_partition, schema)


def _order_depth_first(df: DataFrame, oversize_bytes: int) -> DataFrame:
    """Group turns into conversations, ordered so that those with a common prefix are adjacent.

    Conversations with no shared prefix stay in the partition where they were aggregated. Only the
    rest are shuffled again, into range partitions that split a tree only if it is oversize.
    """
    message_cols = sanitise_text("role").alias("role"), sanitise_text("text").alias(
        "text"
    )
    # Wrap the id in a struct to make the join key null-safe.
    turns = df.select(
        struct("conv_id").alias("key"), "turn", struct(*message_cols).alias("said")
    )
    shared_keys = _find_shared_prefix_conversations(turns, oversize_bytes)
    sorted_turns = sort_array(collect_list(struct("turn", "said")))["said"].alias(
        "turns"
    )
    standalone_df = (
        turns.join(shared_keys, "key", "anti").groupBy("key").agg(sorted_turns)
    )
    shared_df = (
        turns.join(shared_keys, "key").groupBy(*shared_keys.columns).agg(sorted_turns)
    )

    with_path_df = shared_df.withColumn(
        "path", transform("turns", lambda turn: xxhash64(turn))
    )
    split_key = when(col("oversize"), struct("path", "key"))
    partitioned_df = with_path_df.repartitionByRange(
        "root", split_key
    ).sortWithinPartitions("path", "key")
    return standalone_df.select("key.conv_id", "turns").union(
        partitioned_df.select("key.conv_id", "turns")
    )


def _find_shared_prefix_conversations(
    turns: DataFrame, oversize_bytes: int
) -> DataFrame:
    """Return ``key``, ``root`` and ``oversize`` for conversations that share their first turn."""
    checkpoint = RollingCheckpoint("chat-outlines")
    root_hash = xxhash64(F.min(struct("turn", "said"))["said"]).alias("root")
    size_bytes = F.sum(octet_length("said.text") + 1).alias("bytes")
    summaries = checkpoint.store(turns.groupBy("key").agg(root_hash, size_bytes))
    tree_stats = summaries.groupBy("root").agg(
        count("*").alias("members"), (F.sum("bytes") > oversize_bytes).alias("oversize")
    )
    shared_roots = Lookup.of(tree_stats.filter(col("members") > 1), "shared-roots")
    return Lookup.of(
        shared_roots.join(summaries, ["root"]).select("key", "root", "oversize"),
        checkpoint,
    ).rows


class _PrefixTree:
    """Builder for one token sequence. In depth-first order, only the last path can be shared."""

    def __init__(self):
        self.token_ids: list[int] = []
        self.position_ids: list[int] = []
        self.loss_mask: list[bool] = []
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []
        self._path: list[int] = []

    def add(
        self,
        conv_id: object,
        turns: list[tuple[list[int], list[bool]]],
        prefix_len: int,
    ) -> None:
        """Add a conversation that shares its first ``prefix_len`` turns with the previous one."""
        del self._path[prefix_len:]
        for tokens, mask in turns[len(self._path) :]:
            self._add_node(tokens, mask)
        for node_index in self._path:
            self.nodes[node_index]["n_conversations"] += 1
        self.conversations.append({"conv_id": conv_id, "last_node": self._path[-1]})

    def _add_node(self, tokens: list[int], mask: list[bool]) -> None:
        parent = self._path[-1] if self._path else None
        ancestors = (
            [] if parent is None else _get_attention_intervals(self.nodes[parent])
        )
        start_position = sum(
            interval["end"] - interval["start"] for interval in ancestors
        )
        span = {"start": len(self.token_ids), "end": len(self.token_ids) + len(tokens)}
        self._path.append(len(self.nodes))
        self.nodes.append(
            {**span, "parent": parent, "n_conversations": 0, "ancestors": ancestors}
        )
        self.token_ids += tokens
        self.position_ids += range(start_position, start_position + len(tokens))
        self.loss_mask += mask


def _get_attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    intervals = node["ancestors"]
    if intervals and intervals[-1]["end"] == node["start"]:
        return [*intervals[:-1], {"start": intervals[-1]["start"], "end": node["end"]}]
    return [*intervals, {"start": node["start"], "end": node["end"]}]


def _pack_sequences(
    conversations: Iterable[dict], tokenizer: tiktoken.Encoding, max_tokens: int
) -> Iterator[dict]:
    tree = _PrefixTree()
    prev_turns = []
    encoded_turns = []
    for conversation in conversations:
        turns, prefix_len = conversation["turns"], 0
        while (
            prefix_len < min(len(turns), len(prev_turns))
            and turns[prefix_len] == prev_turns[prefix_len]
        ):
            prefix_len += 1
        encoded_suffix = [
            _encode_turn(tokenizer, **turn) for turn in turns[prefix_len:]
        ]
        prev_turns = turns
        encoded_turns = encoded_turns[:prefix_len] + encoded_suffix

        num_tokens = len(tree.token_ids) + sum(
            len(tokens) for tokens, _ in encoded_suffix
        )
        is_full = (encoded_suffix and num_tokens > max_tokens) or len(
            tree.conversations
        ) >= max_tokens
        if tree.nodes and (is_full or not prefix_len):
            yield vars(tree)
            tree = _PrefixTree()
        tree.add(conversation["conv_id"], encoded_turns, prefix_len)
    if tree.nodes:
        yield vars(tree)


def _encode_turn(
    tokenizer: tiktoken.Encoding, role: str, text: str
) -> tuple[list[int], list[bool]]:
    opening, body, closing = (
        encode(tokenizer, part) for part in render_turn(role, text)
    )
    mask = (
        [False] * len(opening)
        + [role == TRAINED_ROLE] * len(body)
        + [False] * len(closing)
    )
    return opening + body + closing, mask


def _decode_tree(tree: dict, tokenizer: tiktoken.Encoding) -> Iterator[dict]:
    tokens = tree["token_ids"]
    mask = tree["loss_mask"]
    for conversation in tree["conversations"]:
        intervals = _get_attention_intervals(tree["nodes"][conversation["last_node"]])
        indices = np.concatenate(
            [np.arange(span["start"], span["end"]) for span in intervals]
        )
        formatted = tokenizer.decode(tokens[indices].tolist())
        loss_text = tokenizer.decode(tokens[indices[mask[indices]]].tolist())
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": formatted,
            "turns": parse_turns(formatted),
            "loss_text": unescape(loss_text),
        }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            yield from batch.slice(start, _BATCH_SIZE).to_pylist()


def _iter_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows like ``_rows``, but keep the per-token columns as NumPy arrays."""
    for batch in batches:
        for tokens, mask, nodes, conversations in zip(*batch.columns):
            yield {
                "token_ids": tokens.values.to_numpy(),
                "loss_mask": mask.values.to_numpy(zero_copy_only=False),
                "nodes": nodes.as_py(),
                "conversations": conversations.as_py(),
            }


def _to_record_batches(
    rows: Iterator[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    while batch_rows := list(islice(rows, _BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)
