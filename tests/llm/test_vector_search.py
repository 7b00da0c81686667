"""Vector codes and nearest neighbours against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from shopstream.llm import partition_search, vector_codes

# Extra columns are named like the operators' own.
SCHEMA = "vec_id long, embedding array<double>, label int, key string, vector string, error string, home string"


def _table(spark, rows):
    return spark.createDataFrame([(*row, "k", "v", "e", "h") for row in rows], SCHEMA)


def _odd_vectors(length):
    return [None, [], [float("nan")] * length, [float("inf")] * length, [None] * length, [1.0] * (length - 1)]


def _brute_codes(whole, parts, entries, rounds):
    """Lloyd's algorithm on every part by full comparison."""
    cut = whole.reshape(len(whole), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()
    squares = lambda part: ((cut[:, part, None, :] - books[part][None]) ** 2).sum(2)
    for _ in range(rounds):
        for part in range(parts):
            code = squares(part).argmin(1)
            for entry in set(code.tolist()):
                members = cut[code == entry, part]
                books[part, entry] = members.sum(0) // len(members)
    distances = np.stack([squares(part) for part in range(parts)])
    return distances.argmin(2).T, distances.min(2).sum(0), books


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_vector_codes_equal_full_comparison(spark, spread):
    """Tight clusters, where whole subtrees share an entry, and loose ones; a third of the vectors are copies of one."""
    random = np.random.Generator(np.random.PCG64(5))
    vectors = random.standard_normal((12, 8))[random.integers(0, 12, 900)] + spread * random.standard_normal((900, 8))
    vectors[::3] = vectors[0]
    labels = [None if i % 4 == 0 else i % 3 for i in range(900)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(2000 + i, v, 1) for i, v in enumerate(_odd_vectors(8))]
    table, books = vector_codes.vector_codes(_table(spark, rows + odd).repartition(5), entries=16)

    codes, errors, expected = _brute_codes(np.floor(vectors * 1024).astype(np.int64), 4, 16, 4)
    assert np.array_equal(books, expected)
    by_label = {label: sum(int(e) for e, other in zip(errors, labels) if other == label) for label in set(labels)}
    found = {r.key: (r.code, r.error, r.label_error) for r in table.collect()}
    assert found == {i: (bytes(codes[i].tolist()).hex(), errors[i], by_label[labels[i]]) for i in range(900)}


def test_vector_codes_of_few_vectors_and_of_none(spark):
    one = _table(spark, [(1, [0.5, -0.5, 0.25, 5000.0], None)])
    table, books = vector_codes.vector_codes(one)
    assert [(r.code, r.error, r.label_error) for r in table.collect()] == [("00000000", 0, 0)]
    assert books.ravel().tolist() == [512, -512, 256, vector_codes.LIMIT]
    for empty in (one.limit(0), _table(spark, [(1, [1.0, 2.0, 3.0], 1)])):  # three components make no four parts
        table, books = vector_codes.vector_codes(empty)
        assert table.count() == 0 and books.size == 0


def test_whole_subtrees_are_assigned_by_their_centre():
    random = np.random.Generator(np.random.PCG64(1))
    centres = random.integers(-4000, 4000, (6, 4))
    points = centres[random.integers(0, 6, 3000)] + random.integers(-20, 20, (3000, 4))
    tree = vector_codes.CoverTree.of(points)
    assert np.array_equal(tree.points, points[tree.order])
    codes, counts, sums = tree.assign(centres)
    assert np.array_equal(codes, vector_codes.squared_distances(points[tree.order].astype(float), centres.astype(float)).argmin(1))
    assert np.array_equal(counts, np.bincount(codes, minlength=6)) and np.array_equal(sums[2], tree.points[codes == 2].sum(0))


def _brute_neighbours(keys, vectors, query, count):
    distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
    order = [i for i in np.lexsort((keys, distance)) if i != query]
    return [(int(keys[i]), float(distance[i])) for i in order[:count]]


def test_neighbours_in_one_partition_are_exact(spark):
    """Few vectors make one partition; copies tie, and smaller keys come first."""
    random = np.random.Generator(np.random.PCG64(8))
    vectors = random.standard_normal((300, 6))
    vectors[100:160] = vectors[100]
    keys = random.permutation(1000)[:300]
    rows = [(int(k), v.tolist(), 0) for k, v in zip(keys, vectors)]
    odd = [(2000 + i, v, 1) for i, v in enumerate([*_odd_vectors(6), [0.0] * 6])]
    table = _table(spark, rows + odd)
    found = {}
    for r in partition_search.nearest_vectors(table, table.filter("vec_id % 10 = 0"), 5).orderBy("query_key", "rank").collect():
        found.setdefault(r.query_key, []).append((r.key, r.distance))
        assert r.rank == len(found[r.query_key])
    expected = {int(k): _brute_neighbours(keys, vectors, i, 5) for i, k in enumerate(keys) if k % 10 == 0}
    assert {q: [k for k, _ in v] for q, v in found.items()} == {q: [k for k, _ in v] for q, v in expected.items()}
    assert all(abs(a - b) < 1e-12 for q in found for (_, a), (_, b) in zip(found[q], expected[q]))


def test_neighbours_over_partitions_and_blocks(spark, monkeypatch):
    """Several partitions, one with many copies and so with several blocks, are searched with high recall."""
    monkeypatch.setattr(partition_search, "PARTITION_ROWS", 200)
    monkeypatch.setattr(partition_search, "BLOCK_ROWS", 256)
    random = np.random.Generator(np.random.PCG64(9))
    vectors = random.standard_normal((30, 12))[random.integers(0, 30, 3000)] + 0.4 * random.standard_normal((3000, 12))
    vectors[1::3] = vectors[1]
    keys = np.arange(3000)
    table = _table(spark, [(i, v.tolist(), 0) for i, v in enumerate(vectors)])
    found = {}
    for r in partition_search.nearest_vectors(table, table.filter("vec_id % 20 = 0"), 10).collect():
        found.setdefault(r.query_key, set()).add(r.key)
    expected = {i: {k for k, _ in _brute_neighbours(keys, vectors, i, 10)} for i in range(0, 3000, 20)}
    assert all(len(keys) == 10 for keys in found.values()) and found.keys() == expected.keys()
    assert sum(len(found[q] & expected[q]) for q in expected) >= 0.9 * 10 * len(expected)


def test_router_needs_few_partitions_for_clusters():
    random = np.random.Generator(np.random.PCG64(2))
    sample = 5 * random.standard_normal((16, 10))[random.integers(0, 16, 4000)] + random.standard_normal((4000, 10))
    home = partition_search.balanced_partitions(sample, partition_search.neighbour_graph(sample, 10), 8)
    assert np.bincount(home, minlength=8).max() <= 1.1 * 4000 / 8 + 1
    assert partition_search.fit_router(sample, 8).probes <= 4


def test_neighbours_of_an_empty_table(spark):
    table = _table(spark, [(1, [1.0], 0)])
    assert partition_search.nearest_vectors(table.limit(0), table).count() == 0
    assert partition_search.nearest_vectors(table, table).count() == 0
