"""Vector codes from cover trees, against rounds over all distances."""

import numpy as np
import pytest

from ridewell.llm.vector_codes import compress, cover_tree, nearest_entries


def rounds_over_all(vectors, parts, size, rounds):
    books = vectors[:size].reshape(-1, parts, vectors.shape[1] // parts).transpose(1, 0, 2).copy()
    cut = vectors.reshape(len(vectors), parts, -1)
    for last in range(rounds + 1):
        codes = np.stack([((cut[:, p, None] - books[p][None]) ** 2).sum(-1).argmin(1) for p in range(parts)], axis=1)
        if last == rounds:
            return codes, sum(((cut[:, p] - books[p][codes[:, p]]) ** 2).sum(-1) for p in range(parts)), books
        for p in range(parts):
            for entry in np.unique(codes[:, p]):
                books[p, entry] = cut[codes[:, p] == entry, p].sum(0) // (codes[:, p] == entry).sum()


@pytest.mark.parametrize("scale", [6, 1000, 1 << 25])
def test_codes_equal_those_of_all_distances(spark, scale):
    rng = np.random.default_rng(scale)
    centres = rng.integers(-scale, scale, (12, 8))
    vectors = centres[rng.integers(0, 12, 3000)] + rng.integers(-scale // 6, scale // 6 + 1, (3000, 8))
    vectors[100:900] = vectors[7]
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5001, [1, None, 1, 1, 1, 1, 1, 1], 1), (5002, [1] * 4, 1), (5003, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, label int").repartition(5)
    got, books = compress(table, parts=2, size=40, rounds=3, keep=("label",))
    codes, error, want = rounds_over_all(vectors, 2, 40, 3)
    assert (books == want).all()
    assert {(r.vec_id, r.label, tuple(r.codes), r.error) for r in got.collect()} == {(i, i % 3, tuple(codes[i].tolist()), int(error[i])) for i in range(3000)}


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(2, [4, 5]), (1, [1, 2]), (1, [1, 2])], "vec_id long, vector array<long>")
    got, books = compress(table, parts=2)
    assert books.tolist() == [[[1], [1], [4]], [[2], [2], [5]]]
    assert sorted((r.vec_id, r.codes, r.error) for r in got.collect()) == [(1, [0, 0], 0), (1, [0, 0], 0), (2, [2, 2], 0)]
    got, books = compress(table.limit(0))
    assert got.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        compress(table, parts=4)


def test_close_points_are_assigned_together():
    rng = np.random.default_rng(1)
    entries = rng.integers(-10_000, 10_000, (16, 8))
    points = entries[rng.integers(0, 16, 2000)] + rng.integers(-50, 50, (2000, 8))
    order, nodes = cover_tree(points)
    starts, ends, best = nearest_entries(points[order], nodes, entries)
    assert len(starts) < 50 and starts[0] == 0 and ends[-1] == 2000 and (starts[1:] == ends[:-1]).all()
    assert (np.repeat(best, ends - starts) == ((points[order][:, None] - entries) ** 2).sum(-1).argmin(1)).all()
