"""Repeated passages, ranked search and the conversation tree, each against a brute-force version."""

import collections
import hashlib
import math
import random
import re

import pytest

from jobmart.llm import prefix_tree, ranked_search, repeated_passages
from tests.llm.rows import ODD, PROSE, documents


@pytest.fixture
def many_partitions(spark):
    """Keeps small shuffles apart, so that work is joined across tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def mixed_texts(seed, count, words=("a", "b", "c", "dd", "é")):
    rng = random.Random(seed)
    passage = [rng.choice(words) + str(rng.randrange(30)) for _ in range(30)]
    texts = []
    for _ in range(count):
        own = [rng.choice(words) + str(rng.randrange(30)) for _ in range(rng.randrange(60))]
        at, size = rng.randrange(20), rng.randrange(31)
        texts.append(" ".join(own[:20] + passage[at:at + size] * rng.choice([0, 1, 1, 2]) + own[20:]))
    return texts


def removed(rows, min_words):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    seen = collections.Counter(tuple(w[j:j + min_words]) for _, w in texts for j in range(len(w) - min_words + 1))
    for i, words in texts:
        gone = [False] * len(words)
        for j in range(len(words) - min_words + 1):
            if seen[tuple(words[j:j + min_words])] > 1:
                gone[j:j + min_words] = [True] * min_words
        yield i, len(words), sum(gone), " ".join(w.decode() for w, g in zip(words, gone) if not g)


def in_any_order(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("min_words", [2, 5, 9, 35])
def test_repeated_windows_are_removed(spark, many_partitions, min_words):
    rows = ODD + [(None, None), (9, "one two " * 300)] + list(enumerate(mixed_texts(min_words, 150), 100))
    found = repeated_passages.without_repeats(documents(spark, rows), min_words).collect()
    assert in_any_order(found) == in_any_order(removed(rows, min_words))


def test_a_passage_with_many_different_surroundings(spark, many_partitions):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(i, f"{' '.join(f'x{i}y{j}' for j in range(9))} {i % 7} {passage} {i % 5} end{i}") for i in range(1500)]
    found = repeated_passages.without_repeats(documents(spark, rows), 21).collect()
    assert in_any_order(found) == in_any_order(removed(rows, 21))


def test_no_documents_have_no_repeats(spark):
    assert repeated_passages.without_repeats(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        repeated_passages.without_repeats(documents(spark), 1)


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranking(docs, queries, top):
    held = [(i, collections.Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    for query, text in sorted(set(queries), key=str):
        scores = []
        for doc_id, own in held:
            norm = 75 + 25 * own.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * own[t] // (1000 * own[t] + 12 * norm)) for t in terms(text) if t in own)
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:top], 1):
            yield query, rank, None if missing else doc_id, -score


@pytest.mark.parametrize("top", [1, 3, 20])
def test_search_finds_the_best_documents(spark, monkeypatch, top):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 7)
    rows = ODD + list(enumerate(mixed_texts(top, 400), 100))
    queries = [(1, PROSE), (1, PROSE), (2, None), (3, "nowhere"), (4, "A1, a1! É dd7 é7"), (None, "word")] \
        + list(enumerate(mixed_texts(99, 10), 10))
    found = ranked_search.top_documents(documents(spark, rows), spark.createDataFrame(
        [(*q, 0) for q in queries], "item_id long, text string, doc_id int"), "item_id", top)
    assert in_any_order(found.collect()) == in_any_order(ranking(rows, queries, top))


def test_search_without_documents_or_queries(spark):
    queries = spark.createDataFrame([(1, PROSE)], "item_id long, text string")
    assert ranked_search.top_documents(documents(spark, []), queries, "item_id").count() == 0
    assert ranked_search.top_documents(documents(spark), queries.limit(0), "item_id").count() == 0


def nodes(conversations):
    members = collections.defaultdict(list)
    cleaned = [(c, tuple((r or "", t or "") for r, t in turns or [])) for c, turns in conversations]
    for c, turns in cleaned:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((c, len(turns)))
    below = {path: [] for path in members}
    for path in members:
        if path:
            below[path[:-1]].append(path)
    first = {path: min((c for c, _ in m if c is not None), default=None) for path, m in members.items()}
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].encode().split()) if path else 0
        leaves[path] = sum(leaves[b] for b in below[path]) or 1
        saved[path] = own + sum(saved[b] for b in below[path])
        ends = sorted(c for c, n in members[path] if n == len(path) and c is not None)
        yield (first[path], len(path), first[path[:-1]] if path else None, len(members[path]), len(below[path]),
               leaves[path], saved[path], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())


def test_conversation_tree(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(prefix_tree, "IDS_AT_ONCE", 10)
    rng = random.Random(5)
    # Made-up conversations that share starts, one of them with many copies.
    rows = [(i - 50, [(rng.choice(["user", None]), rng.choice(["hi there", "é", "", None, "a b c"]))
                      for _ in range(rng.randrange(7))]) for i in range(400)]
    rows += [(1000 + i, [("user", "hi there"), ("assistant", "a b")]) for i in range(150)]
    rows += [(7, [("user", "again")]), (7, None), (None, [("user", "hi there")]), (-99, [("user", "x y")] * 300)]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows],
                                  "conv_id long, turns array<struct<role:string,text:string>>, depth int, node string")
    assert in_any_order(prefix_tree.prefix_nodes(table).collect()) == in_any_order(nodes(rows))
    assert prefix_tree.prefix_nodes(table.limit(0)).count() == 0


def test_turns_are_put_in_order(spark):
    turns = spark.createDataFrame([(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None)],
                                  "conv_id long, turn int, role string, text string")
    assert [t["text"] for t in prefix_tree.in_order(turns).first()["turns"]] == ["a", "", "c"]
