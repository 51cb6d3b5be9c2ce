import hashlib
import random
from collections import defaultdict

import pytest

from hexflow.llm import prefix_trie as pt


def trie_of(conversations):
    """Brute force over {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(c)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                  sum(n[:-1] == node for n in members if n), sum(n not in children for n in below), saved, digest))
    return rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_equals_brute_force(spark, partitions, monkeypatch):
    # Turns made up for the test, so few that conversations share beginnings and copies are common.
    rng = random.Random(partitions)
    conversations = {c: [("user" if i % 2 else "bot", rng.choice(["a", "bé", "c" * 9])) for i in range(rng.choice([1, 2, 5, 9]))] for c in range(150)}
    conversations |= {c: [("user", "hello"), ("bot", "hi")] for c in range(150, 260)}
    conversations[260] = [("user", str(i)) for i in range(200)]
    rows = [(c, i if i else None, r, t, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    conversations |= {-3: [], 500: []}
    ids = spark.createDataFrame([(c,) for c in conversations] + [(-3,), (None,)], "conv_id long")
    rows = rows + [(None, 1, "user", "no conversation", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    monkeypatch.setattr(pt, "CHUNK", 100)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(r) for r in pt.prefix_trie(turns, ids).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(got) == len(set(got)) and set(got) == trie_of(conversations)


def test_nulls_ties_and_no_rows(spark):
    turns = spark.createDataFrame([(1, None, None, None), (1, 2, "user", "b"), (2, 0, "", ""), (2, 1, "user", "b"), (2, 1, "user", "b")],
                                  "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.depth): (r.n_convs, r.n_leaves, r.saved_tokens) for r in pt.prefix_trie(turns).collect()}
    assert got == {(1, 0): (2, 1, 1), (1, 1): (2, 1, 1), (1, 2): (2, 1, 1), (2, 3): (1, 1, 0)}
    assert pt.prefix_trie(turns.limit(0)).isEmpty()


def test_queue_in_files():
    rng, queue = random.Random(1), pt.SpillingQueue(50)
    items = [(rng.randrange(300), i) for i in range(30_000)]
    got, waiting = [], sorted(items[:1000])
    for item in items[:1000]:
        queue.push(item)
    for _ in range(500):
        got.append(queue.pop())
    assert got == waiting[:500]
    for item in items[1000:]:
        queue.push(item)
    assert [queue.pop() for _ in range(29_500)] == sorted(waiting[500:] + items[1000:]) and queue.peek() is None
