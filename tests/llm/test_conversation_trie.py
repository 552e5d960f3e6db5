"""The trie of made-up conversations against one built turn by turn."""

from __future__ import annotations

from collections import defaultdict

from tablewise.llm.conversation_trie import build_trie, number_turns

SCHEMA = "turn INT, conv_id BIGINT, role STRING, text STRING, block STRING"


def plain_trie(sequences: dict[int, tuple]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(sequences.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    found = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        found.add((
            own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children[node]),
            sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
        ))
    return found


def test_equals_a_trie_built_turn_by_turn(spark):
    # Made-up turns: one long conversation, copies, equal turns, nulls, and lengths around powers of two.
    rows = [(i, c, "user", f"t{i % 3}", "x") for c in (1, 5) for i in range(37)]
    rows += [(i, 100 + n, "user" if i else None, f"t{i % 3}", "x") for n in range(1, 18) for i in range(n)]
    rows += [(i, 200 + c % 3, "user", "same", "x") for c in range(9) for i in (1, 1, 2)]
    rows += [(None, 300, "a", None, "x"), (1, 300, None, "ž", "x"), (1, 300, "a", "", "x"), (0, None, "a", "b", "x")]
    numbered = number_turns(spark.createDataFrame(rows, SCHEMA))
    sequences = defaultdict(tuple)
    for r in numbered.orderBy("conv_id", "position").collect():
        sequences[r.conv_id] += ((r.role, r.text),)
        assert r.position == len(sequences[r.conv_id])
    assert sequences[300] == (("a", ""), ("", "ž"), ("a", ""))
    assert len(sequences[200]) == 9
    sequences[999] = ()
    members = spark.createDataFrame([(c,) for c in sequences], "conv_id BIGINT")
    trie = build_trie(numbered, members)
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    got = [tuple(r) for r in trie.nodes.select(names).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(sequences)
    assert {r.member: (r.conv_id, r.depth) for r in trie.ends.collect()} == {
        c: (min(m for m, t in sequences.items() if t[: len(turns)] == turns), len(turns))
        for c, turns in sequences.items()
    }


def test_no_conversations_and_no_turns(spark):
    empty = number_turns(spark.createDataFrame([], SCHEMA))
    assert build_trie(empty).nodes.count() == 0
    members = spark.createDataFrame([(7,), (3,)], "conv_id BIGINT")
    assert [tuple(r) for r in build_trie(empty, members).nodes.collect()] == [(3, 0, None, 2, 0, 1, 0)]
