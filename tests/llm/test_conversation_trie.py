"""The prefix trie against a plain dictionary of prefixes."""
import hashlib
import random

import pytest

from strata.llm.conversation_trie import WIDTH, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children, leaves, saved = ({path: 0 for path in members} for _ in range(3))
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    rows = []
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path],
                     leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations(n, longest, seed):
    """Made-up chat turns; about half of the conversations go on from a part of an earlier one."""
    rng, made = random.Random(seed), {}
    for conv in rng.sample(range(1000), n):
        start = rng.choice([*made.values()])[:rng.randint(0, longest)] if made and rng.random() < 0.6 else []
        made[conv] = start + [(rng.choice("ua"), "é" * rng.randint(0, 3)) for _ in range(rng.randint(0, longest - len(start)))]
    return made


@pytest.mark.parametrize("longest", [5, WIDTH, 5 * WIDTH])
def test_trie_matches_a_dictionary(spark, longest):
    made = made_up_conversations(60, longest, longest)
    rows = [(c, i, role, text) for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in made], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(made)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "user", "b"), (2, 1, "", ""), (2, 1, "", ""), (None, 1, "user", "x"), (3, 7, "", None)]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS a", "2 AS block", "3 AS conv", "4 AS level")
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves) for r in conversation_trie(turns).collect()}
    assert found == {(1, 0): (None, 4, 2, 3), (1, 1): (1, 3, 2, 2), (1, 2): (1, 1, 0, 1), (2, 2): (1, 1, 0, 1), (None, 1): (1, 1, 0, 1)}


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
