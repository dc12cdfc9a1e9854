"""Compare the conversation trie with a dictionary-based reference implementation. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from needmap.llm import jobs
from needmap.llm.prefix_trie import build_trie
from needmap.llm.turn_sections import split_conversations
from needmap.session import create_local_df
from tests.llm.support import prose, with_stale_results
from tests.support import assert_same_rows, read_input_rows, records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows):
    """Return the ordered (role, text) pairs of each conversation, keyed by conversation ID."""
    conversations = defaultdict(list)
    normalised_rows = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, _, *turn in sorted(
        row for row in normalised_rows if row[0] is not None
    ):
        conversations[conv_id].append(tuple(turn))
    return dict(conversations)


def build_reference_trie(conversations):
    """Return the expected node rows and the terminal node of each conversation."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    nodes = []
    terminals = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])] |= (
                {tuple(turns[: depth + 1])} if depth < len(turns) else set()
            )

    def visit(prefix, parent):
        conv_ids = ids_by_prefix[prefix]
        child_totals = [
            visit(child, ids_by_prefix[prefix][0]) for child in children[prefix]
        ]
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        totals = (
            sum(n_leaves for n_leaves, _ in child_totals) or 1,
            sum(words_saved for _, words_saved in child_totals)
            + (len(conv_ids) - 1) * n_words,
        )
        terminal_ids = [
            conv_id
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        ]
        checksum = hashlib.sha256(",".join(map(str, terminal_ids)).encode()).hexdigest()
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                parent,
                len(conv_ids),
                len(child_totals),
                *totals,
                checksum,
            )
        )
        terminals.extend(
            (conv_ids[0], len(prefix), conv_id) for conv_id in terminal_ids
        )
        return totals

    visit((), None)
    return nodes, terminals


@pytest.mark.parametrize("shard_size", [1, 7, 1024])
def test_trie_matches_reference_for_any_shard_size_with_edge_cases_and_skew(
    spark, shard_size
):
    rng = random.Random(shard_size)
    messages = [("user", "hi there"), ("user", "a\tb\x0bc\xa0d "), ("bot", "hi there")]
    messages += [(None, ""), ("", None), ("us", "er"), ("user", "")]
    conv_ids = rng.sample(range(-50, 2000), 300)
    rows = [
        (conv_id, turn, *rng.choice(messages))
        for conv_id in conv_ids[:200]
        for turn in range(rng.randrange(6))
    ]
    rows += [
        (conv_id, turn, *messages[turn])
        for conv_id in conv_ids[200:]
        for turn in range(2)
    ]
    rows += [(2**62, turn, *messages[turn % 3]) for turn in range(300)] + [
        (None, 0, "user", "lost")
    ]
    rows += [(3000 + n, 5, "user", prose(0, 20_000)) for n in range(2)]
    rows += [
        (4000, turn, *rng.choice(messages)) for turn in (None, None, -1, 3, 3, 3)
    ] + rows[:40]
    rng.shuffle(rows)
    expected_nodes, expected_terminals = build_reference_trie(
        {conv_id: [] for conv_id in conv_ids} | group_turns_by_conversation(rows)
    )

    turns_df = with_stale_results(
        create_local_df(spark, rows, TURNS_SCHEMA),
        "slot",
        "count",
        "path",
        "depth",
        "words",
        "node",
    )
    trie = build_trie(
        turns_df,
        create_local_df(spark, zip([*conv_ids, *conv_ids, None]), "conv_id long"),
        shard_size=shard_size,
    )
    assert_same_rows(trie.nodes(checksums=True).drop("n_words"), expected_nodes)
    assert_same_rows(trie.ends(), expected_terminals)
    assert max(len(row["ends"]) for row in records(trie.edge_parts)) <= shard_size


@pytest.mark.parametrize(("section_turns", "shard_size"), [(1, 1024), (3, 2)])
def test_sectioned_trie_matches_reference_wherever_conversations_branch_or_end(
    spark, section_turns, shard_size
):
    rng = random.Random(section_turns)
    messages = [("user", "yes"), ("user", "not at all"), ("bot", "yes"), (None, None)]
    histories = [[]]
    for _ in range(120):
        base_history = rng.choice(histories[-10:])
        shared_prefix = base_history[: len(base_history) - rng.randrange(3)]
        histories.append(shared_prefix + rng.choices(messages, k=rng.randrange(5)))
    conv_ids = rng.sample(range(-50, 2000), len(histories))
    rows = [
        (conv_id, turn, *message)
        for conv_id, history in zip(conv_ids, histories)
        for turn, message in enumerate(history)
    ]
    rows += [(4000, rng.choice([None, 3]), *rng.choice(messages)) for _ in range(200)]
    rng.shuffle(rows)
    expected_nodes, expected_terminals = build_reference_trie(
        {conv_id: [] for conv_id in conv_ids} | group_turns_by_conversation(rows)
    )

    turns_df = with_stale_results(
        create_local_df(spark, rows, TURNS_SCHEMA),
        "start",
        "stem",
        "serial",
        "run",
        "position",
    )
    conv_ids_df = create_local_df(spark, zip(conv_ids), "conv_id long")
    trie = build_trie(
        turns_df, conv_ids_df, shard_size=shard_size, section_turns=section_turns
    )
    assert_same_rows(trie.nodes(checksums=True).drop("n_words"), expected_nodes)
    assert_same_rows(trie.ends(), expected_terminals)


def test_identical_turns_are_split_into_bounded_sections_with_distinct_prefixes(spark):
    turns_df = spark.range(3000).selectExpr(
        "7 AS conv_id", "bigint(NULL) AS turn", "'user' AS role", "'again' AS text"
    )
    short_df, sections_df = split_conversations(turns_df, None, 100)
    assert short_df.isEmpty()
    expected = [(start, 100) for start in range(0, 3000, 100)] + [(3000, 0)]
    assert_same_rows(
        sections_df.selectExpr("start", "size(words) AS n_turns"), expected
    )
    assert sections_df.select("stem").distinct().count() == len(expected)


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_only_root(spark):
    empty_df = create_local_df(spark, [], TURNS_SCHEMA)
    assert records(jobs.build_trie_report(empty_df)) == []
    expected_nodes, _ = build_reference_trie({9: [], 10: [], 11: []})
    assert_same_rows(
        jobs.build_trie_report(empty_df, spark.range(9, 12).toDF("conv_id")),
        expected_nodes,
    )


def test_trie_job_lists_every_prefix(spark, data_dir):
    rows = [tuple(row.values()) for row in read_input_rows(data_dir, "conversations")]
    assert_same_rows(
        jobs.conversation_trie(spark, data_dir),
        build_reference_trie(group_turns_by_conversation(rows))[0],
    )


def test_deep_trie_builds_without_extra_passes_or_recursion(spark):
    turns_df = spark.range(60_000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'go on' AS text"
    )
    nodes_df = (
        build_trie(turns_df.where("turn > 0"))
        .nodes()
        .where("depth IN (0, 29999, 30000)")
    )
    expected = [
        (0, 0, None, 2, 1, 1, 59_998, 0),
        (0, 29_999, 0, 2, 1, 1, 2, 2),
        (1, 30_000, 0, 1, 0, 1, 0, 2),
    ]
    assert_same_rows(nodes_df, expected)
