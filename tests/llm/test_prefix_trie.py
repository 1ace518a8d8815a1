"""Compare the prefix trie with a reference implementation, using synthetic chat turns."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from coldslate.llm import count_min
from coldslate.llm.count_min import flag_possible_duplicates
from coldslate.llm.prefix_trie import build_prefix_trie
from coldslate.llm.queries import prefix_trie_report, read_table
from coldslate.llm.queries_sql import PREFIX_NODES_SQL
from tests.llm.support import run_corpus_sql, with_clashing_columns
from tests.support.compare import (
    assert_same_rows,
    make_dataframe,
    get_executed_plan,
    rows,
)
from tests.test_retries import fail_first_attempt

TURNS = "conv_id long, turn long, role string, text string"


def reference_conversations(turns: list[tuple], empty_conv_ids=()) -> dict[int, tuple]:
    grouped = {conv_id: [] for conv_id in empty_conv_ids}
    for conv_id, turn, role, text in turns:
        grouped.setdefault(conv_id, []).append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    grouped.pop(None, None)
    return {
        conv_id: tuple(turn[2:] for turn in sorted(group))
        for conv_id, group in grouped.items()
    }


def reference_trie(conversations: dict[int, tuple]) -> list[tuple]:
    nodes = []

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        branches = defaultdict(list)
        for conv_id in conv_ids:
            branches[conversations[conv_id][depth : depth + 1]].append(conv_id)
        ends_hash = hashlib.sha256(
            ",".join(map(str, branches.pop((), []))).encode()
        ).hexdigest()
        children = [
            visit(ids, depth + 1, conv_ids[0], turn[0][1])
            for turn, ids in branches.items()
        ]
        leaves = sum(leaves for leaves, _ in children) or 1
        saved = sum(saved for _, saved in children) + (len(conv_ids) - 1) * len(text)
        nodes.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(children),
                leaves,
                saved,
                ends_hash,
            )
        )
        return leaves, saved

    visit(sorted(conversations), 0, None, "")
    return sorted(nodes)


def branching_turns() -> list[tuple]:
    """Generate short random conversations (one third duplicates) and long ones that diverge late."""
    rng, turns = random.Random(0), []
    for conv_id in rng.sample(range(-500, 10_000), 900):
        texts = rng.choices(["a", "bb", "ccc😀"], k=rng.randint(1, 9))
        texts = ["bb", "a"] if conv_id % 3 == 0 else texts
        turns += [(conv_id, 2 * turn, "user", text) for turn, text in enumerate(texts)]
    for conv_id, length in ((20_000, 150), (20_001, 300), (20_002, 200)):
        turns += [(conv_id, turn // 2, "user", f"{turn:03}") for turn in range(length)]
    turns.append((20_002, 999, "user", "bye"))
    return rng.sample(turns, len(turns))


def test_sample_report_matches_sql(spark, sample_folder):
    report = prefix_trie_report(read_table(spark, sample_folder, "conversations"))
    assert_same_rows(report, run_corpus_sql(PREFIX_NODES_SQL, sample_folder))
    assert {dtype for _, dtype in report.drop("ends_sha256").dtypes} == {"bigint"}


def test_handles_skewed_prefixes_and_long_conversations_with_task_retries(
    spark, as_if_large
):
    turns = branching_turns()
    empty_conv_ids = [-700, 30_000]
    conv_ids_df = make_dataframe(
        spark, zip([*empty_conv_ids, *empty_conv_ids, None, 20_000]), "conv_id long"
    )
    report = prefix_trie_report(
        fail_first_attempt(make_dataframe(spark, turns, TURNS).coalesce(2)), conv_ids_df
    )
    assert rows(report) == reference_trie(
        reference_conversations(turns, empty_conv_ids)
    )


def test_sketch_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(count_min, "COUNTERS_PER_KEY", 0.3)
    turns = branching_turns()
    report = prefix_trie_report(make_dataframe(spark, turns, TURNS))
    assert rows(report) == reference_trie(reference_conversations(turns))


EDGE_CASE_TURNS = [
    (1, None, None, None),
    (1, 0, "user", "long" * 500_000),
    (2, -5, "", ""),
    (2, 7, "user", "long" * 500_000 + "!"),
    *[(3, 1, "user", "twice")] * 2,
    (4, 1, "user", "twice"),
    (5, 0, "user", "z"),
    (5, 0, "user", "é"),
    (5, 0, "assistant", "é"),
    (6, 0, "a", ":b"),
    (7, 0, "a:", "b"),
    (None, 0, "user", "nobody's"),
]


@pytest.mark.parametrize(
    "turns",
    [EDGE_CASE_TURNS, EDGE_CASE_TURNS[4:6]],
    ids=["odd rows", "one conversation"],
)
def test_edge_cases_match_reference(spark, turns):
    turns_df = with_clashing_columns(make_dataframe(spark, turns, TURNS)).withColumn(
        "depth", lit("mine")
    )
    assert rows(prefix_trie_report(turns_df)) == reference_trie(
        reference_conversations(turns)
    )


def test_empty_input_has_no_root_node(spark):
    assert prefix_trie_report(make_dataframe(spark, [], TURNS)).collect() == []


def test_trie_round_trips_conversations_without_shuffling_tails(spark):
    turns = branching_turns()
    trie = build_prefix_trie(make_dataframe(spark, turns, TURNS), tokens=lit(1))
    assert "Exchange" not in get_executed_plan(trie.nodes)
    nodes = {node.node: node for node in trie.with_turns().collect()}
    restored = {}
    for end in trie.ends.collect():
        node, restored[end.conv_id] = nodes[end.node], ()
        while node.parent:
            restored[end.conv_id] = ((node.role, node.text), *restored[end.conv_id])
            node = nodes[node.parent]
    assert restored == reference_conversations(turns)
    assert node.saved_tokens == len(turns) - (len(nodes) - 1)


@pytest.mark.parametrize(
    "sketch_bytes", [2**27, 2**19], ids=["two strips", "three slices"]
)
def test_sketch_flags_all_duplicates_with_few_false_positives(spark, sketch_bytes):
    keys = spark.range(10**6).selectExpr("IF(id % 10 = 0, id % 500000, id) AS key")
    flagged_df = flag_possible_duplicates(keys, "key", 10**6, sketch_bytes)
    flag_rates = flagged_df.groupBy(expr("key % 10 = 0")).agg(
        expr("avg(int(maybe_repeated))")
    )
    assert dict(rows(flag_rates)) == {True: 1, False: pytest.approx(0.01, abs=0.005)}
