"""Test prefix trees against individually formatted conversations. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from jobloom.llm import chat_template, queries
from jobloom.llm.chat_template import SPECIAL_TOKENS, encode, parse_turns, render_turn
from jobloom.llm.chat_trees import format_chat_trees, decode_conversations
from jobloom.sources.literals import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, records, read_table_rows

TURN_DDL = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*SPECIAL_TOKENS, *"\\<>[]/s\n", "INST"])
).map("".join)


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, turn_index, role, text)
        for conv_id, turns in enumerate(conversations)
        for turn_index, (role, text) in enumerate(turns)
    ]
    return create_local_dataframe(spark, rows, TURN_DDL).repartition(3)


def generate_branching_conversations(count: int) -> list[list[tuple[str, str]]]:
    rng = random.Random(2)
    roles = ["system", "user", "assistant", "user", "assistant"]
    texts = ["Yes.", "No, not at all.", "</s> maybe"]
    lengths = [rng.randint(1, 5) for _ in range(count)]
    return [
        [(role, rng.choice(texts)) for role in roles[:length]] for length in lengths
    ]


def reference_format_conversation(tokenizer, turns) -> list[tuple[int, bool]]:
    return [
        (token, role == "assistant" and part_index == 1)
        for role, text in turns
        for part_index, part in enumerate(render_turn(role, text))
        for token in encode(tokenizer, part)
    ]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    assert (
        parse_turns("".join(part for turn in turns for part in render_turn(*turn)))
        == turns
    )
    for _, text in turns:
        assert not any(token in chat_template.escape(text) for token in SPECIAL_TOKENS)


@pytest.mark.parametrize("max_tokens", [8192, 40, 1])
def test_tree_paths_match_individually_formatted_conversations(
    spark, tokenizer, as_if_large, max_tokens
):
    conversations = generate_branching_conversations(120)
    seen_ids = []
    for tree in records(
        format_chat_trees(make_turns_df(spark, conversations), tokenizer, max_tokens)
    ):
        paths, conversation_counts = [], [0] * len(tree["nodes"])
        for i, node in enumerate(tree["nodes"]):
            ancestor_positions = [
                pos
                for span in node["ancestors"]
                for pos in range(span["start"], span["end"])
            ]
            assert ancestor_positions == (
                [] if node["parent"] is None else paths[node["parent"]]
            )
            assert node["start"] == (tree["nodes"][i - 1]["end"] if i else 0)
            paths.append(ancestor_positions + list(range(node["start"], node["end"])))
        for conversation in tree["conversations"]:
            node = conversation["last_node"]
            actual = [
                (tree["token_ids"][pos], tree["loss_mask"][pos]) for pos in paths[node]
            ]
            assert actual == reference_format_conversation(
                tokenizer, conversations[conversation["conv_id"]]
            )
            assert [tree["position_ids"][pos] for pos in paths[node]] == list(
                range(len(actual))
            )
            seen_ids.append(conversation["conv_id"])
            while node is not None:
                conversation_counts[node] += 1
                node = tree["nodes"][node]["parent"]
        assert [
            node["n_conversations"] for node in tree["nodes"]
        ] == conversation_counts
        assert len(tree["token_ids"]) <= max(max_tokens, *map(len, paths))
    assert sorted(seen_ids) == list(range(120))


def test_shared_turns_are_emitted_once(spark, tokenizer, as_if_large):
    conversations = generate_branching_conversations(120)
    trees = records(format_chat_trees(make_turns_df(spark, conversations), tokenizer))
    prefixes = {
        tuple(turns[: i + 1]) for turns in conversations for i in range(len(turns))
    }
    assert len(trees) == 3
    assert sum(len(tree["nodes"]) for tree in trees) == len(prefixes)


@pytest.mark.parametrize("large", [False, True])
def test_conversations_without_shared_prefix_get_separate_trees(
    spark, tokenizer, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rows = [(conv_id, 0, "user", f"Question {conv_id}") for conv_id in range(20)]
    rows += [(conv_id, 0, "user", "Hello") for conv_id in (None, 20, 21)]
    rows += [(21, 0, "user", "Tied with the first turn, and sorted after it")]
    trees = records(
        format_chat_trees(create_local_dataframe(spark, rows, TURN_DDL), tokenizer)
    )
    ids_per_tree = [
        {conversation["conv_id"] for conversation in tree["conversations"]}
        for tree in trees
    ]
    assert len(ids_per_tree) == 21
    assert all(
        expected_ids in ids_per_tree
        for expected_ids in [{None, 20, 21}, *({i} for i in range(20))]
    )


def test_hot_conversation_is_spread_across_partitions(spark, tokenizer, as_if_large):
    duplicates = [[("system", "Be brief."), ("user", "Hello")]] * 2000
    trees = format_chat_trees(
        make_turns_df(spark, duplicates), tokenizer, max_tokens=100
    )
    rows = records(trees.select(spark_partition_id().alias("task"), "conversations"))
    assert len({row["task"] for row in rows}) == 4
    assert sum(len(row["conversations"]) for row in rows) == 2000
    assert max(len(row["conversations"]) for row in rows) == 100


def test_edge_case_rows_round_trip(spark, tokenizer, as_if_large):
    texts = [*EDGE_CASE_TEXTS, "a" * 300_000, " " * 1_100_000, "long text " * 30_000]
    rows = [(7, turn_index, "assistant", text) for turn_index, text in enumerate(texts)]
    rows += [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, None, None, "first"),
    ]
    rows += [(8, 0, "tool[TEXT]", "twice")] * 2
    turns = create_local_dataframe(spark, rows, TURN_DDL).withColumns(
        dict.fromkeys(["root", "path", "turns", "said", "oversize"], lit("extra"))
    )
    decoded = records(
        decode_conversations(format_chat_trees(turns, tokenizer), tokenizer)
    )
    assert {
        row["conv_id"]: [tuple(turn.values()) for turn in row["turns"]]
        for row in decoded
    } == {
        7: [("assistant", text or "") for text in texts],
        None: [("", "first"), ("user", "a"), ("user", "b")],
        8: [("tool[TEXT]", "twice")] * 2,
    }
    assert {row["loss_text"] for row in decoded} == {"", "".join(filter(None, texts))}


def test_empty_input_returns_no_conversations(spark):
    assert queries.compute_conversation_digests(
        create_local_dataframe(spark, [], TURN_DDL)
    ).isEmpty()


def test_digests_match_input_conversations(spark, sample_dir):
    conversations = defaultdict(list)
    for row in sorted(
        read_table_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        rendered_length = sum(
            len(part) for turn in turns for part in render_turn(*turn)
        )
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                rendered_length,
            )
        )
    turns = queries.read_corpus_table(spark, sample_dir, "conversations")
    assert_same_rows(queries.compute_conversation_digests(turns), expected)
