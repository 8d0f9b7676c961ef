"""Near-duplicate documents and vectors against brute force."""

from __future__ import annotations

import itertools
import random
import tempfile

import numpy as np
import pandas as pd
from texts import prose

from meterline.llm import vector_dedup
from meterline.llm.minhash_dedup import near_duplicates, without_near_duplicates
from meterline.llm.vector_dedup import near_duplicate_vectors


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_documents_match_brute_force(documents):
    rng, rows = random.Random(3), []
    for base in range(6):
        words = prose(base, 120).split(" ")
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy))
    rows += ["", None, "  \n", "three short words", "Three SHORT words", prose(99, 30_000), prose(99, 30_000)]
    rows = list(enumerate(rows))
    sets = {i: shingles(t) for i, t in rows}
    pairs = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    expected = components(sets, pairs)
    got = {r.doc_id: r for r in near_duplicates(documents(rows)).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == expected[i]) for i, r in got.items())


def test_rows_without_id_and_repeated_ids(documents):
    rows = near_duplicates(documents([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "q r s")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (2, 2, True),
    ]
    assert near_duplicates(documents([])).count() == 0


def test_only_duplicate_rows_are_dropped(documents):
    first, other, lone = prose(1, 50), prose(2, 50), prose(3, 50)
    rows = [(1, first), (2, first), (2, other), (3, lone), (3, lone), (4, None), (4, None), (None, first), (5, "")]
    left = without_near_duplicates(documents(rows))
    assert left.columns == documents([]).columns
    key = lambda r: (r[0] or 0, r[1] or "")
    expected = [(1, first), (2, other), (3, lone), (4, None), (None, first), (5, "")]
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=key) == sorted(expected, key=key)


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = [list(map(float, centres[i % 30] + rng.normal(size=16) * 0.25)) for i in range(600)]
    vectors += [vectors[0], vectors[0]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    expected = components(range(len(rows)), np.argwhere(near).tolist())
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    links = near.sum(axis=1).tolist() + [0] * len(odd)
    assert [got[i].n_links for i in range(len(rows))] == links
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_graphs_of_vectors_are_not_copied_to_search_tasks(spark, monkeypatch):
    # Several shards and search tasks, with ids that a double can't hold.
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_dedup, "QUERY_ROWS", 40)
    far = 2**60
    vectors = np.random.default_rng(3).normal(size=(300, 8))
    rows = [(far + i, list(map(float, vectors[i % 300] * (1 + i // 300)))) for i in range(600)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1)
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    # Twice as long vectors have the same direction.
    assert {r.vec_id: r.n_links for r in got.collect()} == {far + i: 2 * links[i % 300] - 1 for i in range(600)}
    # A graph is a row of no shuffle: search tasks get entries only.
    graphs = vector_dedup._build_graphs(tempfile.mkdtemp(prefix="meterline-test-"))
    own = pd.DataFrame({"id": range(300), "copies": 1, "vector": list(vectors), "shard": 0})
    assert graphs(own).memory_usage(deep=True).sum() < 1000


def test_a_search_compares_each_entry_with_a_query_once(monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(900, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph, compared = vector_dedup.Graph(vectors), []
    real = vector_dedup.cosines_of_pairs
    monkeypatch.setattr(vector_dedup, "cosines_of_pairs", lambda left, a, right, b: compared.extend(zip(a, b, strict=True)) or real(left, a, right, b))
    graph._search(graph.links[0], vectors[:40].astype(np.float32), np.zeros((40, 1), dtype=np.int32), 32, len(vectors))
    assert len(compared) == len(set(compared)) > 40 * 32


def test_small_graphs_hold_all_links_of_equal_and_single_vectors():
    one = np.array([[0.6, 0.8]])
    for vectors in (one, np.repeat(one, 2, axis=0), np.vstack([one, -one, one])):
        q, e = vector_dedup.linked(vector_dedup.Graph(vectors), vectors, vectors, 0.9)
        assert set(zip(q, e, strict=True)) == set(zip(*np.nonzero(vectors @ vectors.T >= 0.9), strict=True))
