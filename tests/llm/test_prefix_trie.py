import hashlib
from collections import defaultdict

from llm_rows import rows_of

from tidemark.llm.prefix_trie import prefix_trie, turn_sequences

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """All nodes by a plain count of prefixes; ``conversations`` maps ids to lists of (role, text)."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))

    def subtree(prefix):
        below = [subtree(c) for c in children[prefix]]
        saved = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        return sum(leaves for leaves, _ in below) or 1, saved + sum(s for _, s in below)

    rows = []
    for prefix, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(prefix))))
        rows.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), len(children[prefix]),
                     *subtree(prefix), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: tuple((v is None, v) for v in r))


def _ordered(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.turn is not None, r.turn or 0)):
        found[r.conv_id].append((r.role or "", r.text or ""))
    return dict(found)


def test_matches_plain_count(spark, tables):
    """Made-up conversations with shared openings, copies, and one that ends where others go on."""
    talks = {i: [("user", "ab" * (i % 2)), ("bot", "x" * (i % 3)), *[("user", str(i // 8 + t)) for t in range(i % 5)]] for i in range(3, 90)}
    talks |= {i: [("user", "same"), ("bot", "é€𝄞")] for i in range(5000, 14000, 7)} | {-4: [("user", "same")], 99: []}
    rows = [(i, t, *turn) for i, turns in talks.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    for capacity in (3, 10_000):
        assert rows_of(prefix_trie(turn_sequences(turns, ids), capacity).select(COLUMNS)) == plain_trie(talks)
    given = spark.read.parquet(f"{tables}/conversations.parquet")
    assert rows_of(prefix_trie(turn_sequences(given), 20)) == plain_trie(_ordered(given.collect()))


def test_odd_rows(spark):
    """Made-up turns: nulls everywhere, repeated rows, an unbounded text and clashing names."""
    rows = [(1, None, None, None), (1, 0, "a", "x" * 300_000), (2, 0, "a", "b"), (2, 0, "a", "b"), (None, 0, "a", "b"), (3, None, "", ""), (4, 2, "ab", ""), (5, 2, "a", "b")]
    turns = spark.createDataFrame([(*r, 7, []) for r in rows], "conv_id long, turn long, role string, text string, first long, path array<long>")
    talks = _ordered([r for r in turns.collect() if r.conv_id is not None])
    for capacity in (1, 100):
        assert rows_of(prefix_trie(turn_sequences(turns), capacity)) == plain_trie(talks)
    assert prefix_trie(turn_sequences(turns.limit(0))).count() == 0
