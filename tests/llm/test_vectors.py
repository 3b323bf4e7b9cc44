"""Operators on embedding tables against plain versions, on small rows with the odd cases in them."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adcwatch.llm import codes, negatives, pivots

TABLE = "vec_id long, embedding array<float>, label int, id string, v int, rank int"


def made_up_vectors(n: int = 420, width: int = 16) -> list[tuple[int, list | None, int | None]]:
    """Invented vectors around a few centres: many equal ones, ties, and unusable rows."""
    chance = np.random.default_rng(7)
    centres = chance.normal(size=(6, width))
    rows = []
    for i in range(n):
        v = centres[i % 6] + chance.normal(size=width) * 0.6
        rows.append((i, [float(np.float32(x)) for x in v / np.linalg.norm(v)], int(i % 6 + i % 2) % 5))
    for i in range(60, 140):  # one vector that many rows share
        rows[i] = (i, rows[60][1], rows[i][2])
    rows[10], rows[20], rows[30] = (10, None, 1), (20, [float("nan")] * width, 1), (30, [None] * width, 1)
    rows[40], rows[50] = (40, rows[40][1], None), (50, [float("inf")] + [0.0] * (width - 1), 2)
    return rows


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(*r, "clash", 1, 1) for r in made_up_vectors()], TABLE)


def usable(rows):
    return [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]


@pytest.mark.parametrize("shape", [(1, 1, 1), (16, 64, 17), (33, 47, 129), (100, 3, 100), (64, 0, 5)])
def test_recursive_products_are_exact(shape):
    chance = np.random.default_rng(1)
    a, b = (chance.integers(-(2**20), 2**20, (n, shape[1])) for n in shape[::2])
    assert (negatives.inner_products(a, b) == a @ b.T).all()


def plain_negatives(rows, step: int):
    rows = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in usable(rows) if label is not None)
    out = []
    for anchor, v, label in (r for r in rows if r[0] % step == 0):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in rows)
        positives = [(i, -s) for s, i, other in scored if other == label and i != anchor][:5]
        for positive, reached in positives:
            held = [(i, -s) for s, i, other in scored if other != label and 50 * reached <= -100 * s <= 95 * reached][:3]
            out += [(anchor, positive, rank, i, reached, s) for rank, (i, s) in enumerate(held, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [32 << 20, 8 * 16 * 50])
def test_hard_negatives_equal_brute_force(vectors, monkeypatch, block_bytes):
    monkeypatch.setattr("adcwatch.llm.blocks.BLOCK_BYTES", block_bytes)
    found = negatives.mine_negatives(vectors, "vec_id % 10 = 0").collect()
    expected = plain_negatives(made_up_vectors(), 10)
    assert sorted(map(tuple, found)) == expected and len(expected) > 300


def test_hard_negatives_of_repeated_rows(spark, vectors):
    twice = vectors.union(vectors).union(vectors.withColumn("vec_id", F.lit(None).cast("long")))
    assert sorted(negatives.mine_negatives(twice, "vec_id % 70 = 0").collect()) == sorted(negatives.mine_negatives(vectors, "vec_id % 70 = 0").collect())


@pytest.mark.parametrize("n,k,spread", [(1, 1, 9), (40, 3, 9), (700, 16, 5000), (700, 16, 2), (3000, 37, 300)])
def test_dual_trees_assign_like_brute_force(n, k, spread):
    chance = np.random.default_rng(n + k)
    points = chance.integers(-spread, spread, (n, 4)) + 40 * chance.integers(0, 9, (n, 1))
    points = points[codes.tree_order(points, codes.LEAF)]
    codebook = points[chance.integers(0, n, k)]  # with equal entries
    expected = ((points[:, None] - codebook) ** 2).sum(axis=2).argmin(axis=1)
    own, sums, counts = codes.nearest_entries(points, codebook)
    assert (own == expected).all() and (counts == np.bincount(expected, minlength=k)).all()
    assert all((sums[e] == points[expected == e].sum(axis=0)).all() for e in range(k))


def plain_codes(rows, parts: int = 8, scale: int = 4096):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, [math.floor(scale * x) for x in v]) for i, v, _ in usable(rows))
    size = len(kept[0][1]) // parts
    cut = [(i, [v[p * size : p * size + size] for p in range(parts)]) for i, v in kept]
    books = [[list(v[p]) for _, v in cut[:16]] for p in range(parts)]
    off = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(7):
        codes = {i: [min(range(len(books[p])), key=lambda e: (off(v[p], books[p][e]), e)) for p in range(parts)] for i, v in cut}
        if step < 6:
            for p in range(parts):
                for e in range(len(books[p])):
                    own = [v[p] for i, v in cut if codes[i][p] == e]
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)] if own else books[p][e]
    return codes, {i: sum(off(v[p], books[p][codes[i][p]]) for p in range(parts)) for i, v in cut}, books


def test_codes_equal_plain_rounds(vectors, monkeypatch):
    monkeypatch.setattr(codes, "BLOCK", 50)
    expected, errors, books = plain_codes(made_up_vectors())
    found, codebooks = codes.compress_vectors(vectors)
    found = found.collect()
    assert codebooks.tolist() == books
    assert {r.vec_id: r.codes for r in found} == expected and {r.vec_id: r.error for r in found} == errors
    totals, labels = defaultdict(int), {i: label for i, _, label in made_up_vectors()}
    for i, e in errors.items():
        totals[labels[i]] += e
    digests = codes.code_digests(vectors).collect()
    assert {r.vec_id: (r.code, r.label_error) for r in digests} == {i: (bytes(c).hex(), totals[labels[i]]) for i, c in expected.items()}
    assert len(digests) == len(expected)


def plain_neighbours(rows, step: int, k: int = 20):
    rows = [(i, np.array(v, float)) for i, v, _ in usable(rows)]
    return {q: sorted((-float((v * w).sum()), i) for i, w in rows if i != q)[:k] for q, v in rows if q % step == 0}


def test_nearest_neighbours_against_brute_force(spark, vectors):
    expected = plain_neighbours(made_up_vectors(), 7)
    found = defaultdict(list)
    for r in sorted(pivots.nearest_neighbours(vectors, "vec_id % 7 = 0").collect()):
        found[r.query_id].append((-r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    assert found.keys() == expected.keys() and all(len(f) == 20 and f == sorted(f) for f in found.values())
    same = sum(len({i for _, i in found[q]} & {i for _, i in expected[q]}) for q in expected)
    assert same >= 0.95 * 20 * len(expected)
    assert [i for _, i in found[70]] == [i for i in range(60, 81) if i != 70]  # equal vectors: the smallest ids


def test_neighbours_of_different_lengths_and_few_rows(spark):
    rows = [(i, [float(i), 1.0, -1.0][: 1 + i % 3]) for i in range(12)]
    found = pivots.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 4 = 0").collect()
    padded = [(i, v + [0.0] * (3 - len(v)), None) for i, v in rows if any(v)]
    assert sorted((r.query_id, r["rank"], r.vec_id, -r.score) for r in found) == sorted(
        (q, rank, i, s) for q, best in plain_neighbours(padded, 4).items() for rank, (s, i) in enumerate(best, 1)
    )


def test_operators_on_empty_tables(vectors):
    for none in (vectors.where("vec_id < 0"), vectors.where("embedding IS NULL")):
        outputs = [negatives.mine_negatives(none, "vec_id % 10 = 0"), codes.code_digests(none), pivots.nearest_neighbours(none, "vec_id % 10 = 0")]
        assert [o.count() for o in outputs] == [0, 0, 0]
