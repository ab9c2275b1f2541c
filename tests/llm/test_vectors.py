"""Vector codes and hard negatives against brute force, on made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from tidewater.llm import hardnegatives, vectorcodes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, rank string"
ODD = [None, [], [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7, [0.5] * 4]


def vectors(count=240, length=8, seed=3):
    """Clustered vectors with ties, repeated rows and null labels."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(length)] for _ in range(6)]
    made = [(i, [round(c + rng.gauss(0, 0.1), 1) for c in rng.choice(centres)], rng.choice([0, 1, 1, 1, 2, None]))
            for i in range(count)]
    return [*made, (count, made[0][1], made[0][2]), (count + 1, made[0][1], 2)]


def table(spark, rows):
    extra = [(1000 + i, v, 1) for i, v in enumerate(ODD)]
    return spark.createDataFrame([(*row, "x", None) for row in rows + extra], SCHEMA).repartition(3)


def whole(values, scale):
    return [math.floor(scale * float(np.float32(x))) for x in values]


def plain_codes(rows, parts, entries, rounds):
    points = np.array([whole(v, 1024) for _, v, _ in sorted(rows)]).reshape(len(rows), parts, -1)
    books = points[:entries].copy()

    def nearest():
        gaps = np.square(points[:, None] - books[None]).sum(3)
        return gaps.argmin(1), gaps.min(1).sum(1)

    for _ in range(rounds):
        code, _ = nearest()
        for part in range(parts):
            for entry in set(code[:, part]):
                mine = points[code[:, part] == entry, part]
                books[entry, part] = mine.sum(0) // len(mine)
    return *nearest(), ",".join(map(str, books.transpose(1, 0, 2).reshape(-1).tolist()))


@pytest.mark.parametrize("entries", [7, 256])
def test_vector_codes_equal_plain_k_means(spark, entries):
    rows = vectors()
    found = {r.vec_id: r for r in vectorcodes.compress(table(spark, rows), parts=2, entries=entries).collect()}
    code, error, text = plain_codes(rows, 2, entries, 4)
    assert sorted(found) == [i for i, _, _ in rows]
    assert [found[i].codes for i, _, _ in sorted(rows)] == code.tolist()
    assert [found[i].error for i, _, _ in sorted(rows)] == error.tolist()
    for label in (0, 1, 2, None):
        of_label = [i for i, _, own in rows if own == label]
        assert {found[i].label_error for i in of_label} == {sum(found[i].error for i in of_label)}
    assert {r.codebooks_sha256 for r in found.values()} == {hashlib.sha256(text.encode()).hexdigest()}


def test_large_components_stay_exact():
    points = np.array([[1 << 26, 0], [(1 << 26) - 1, 1], [0, 0]])
    wanted = [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, q)) for q in points] for p in points]
    assert vectorcodes.squared_distances(points, points).tolist() == wanted


def plain_negatives(rows, step, positives, negatives, percent):
    known = [(i, np.array(whole(v, 256)), label) for i, v, label in rows if label is not None]
    found = []
    for i, v, label in known:
        if i % step:
            continue
        scored = sorted((-int(v @ w), j, other) for j, w, other in known if j != i)
        for score, j, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and percent * -score <= 100 * -s[0] <= 100 * -score]
            found += [(i, j, k + 1, s[1], -score, -s[0]) for k, s in enumerate(fits[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("group", [1 << 15, 8])
def test_hard_negatives_equal_a_full_search(spark, group):
    rows = vectors()
    found = hardnegatives.mine(table(spark, rows), "id % 10 = 0", positives=3, negatives=4, percent=70, group=group)
    wanted = plain_negatives(rows, 10, 3, 4, 70)
    assert len(wanted) > 50
    assert sorted(map(tuple, found.collect())) == wanted


@pytest.mark.parametrize("length", [3, 64, 100])
def test_intervals_hold_the_true_products(length):
    rng = np.random.default_rng(length)
    rows, anchors = rng.integers(-300, 300, (200, length)), rng.integers(-300, 300, (40, length))
    rows[0], anchors[0], rows[1] = 0, 0, anchors[1]
    turned = rows @ hardnegatives.rotation(length)
    along = np.abs(turned).sum(1) / math.sqrt(length)
    rest = np.sqrt(np.maximum(np.square(rows).sum(1) - along**2, 0))
    wide = np.zeros((40, 1), np.int64)
    queries = hardnegatives.Queries(np.arange(40), np.zeros(40), anchors, wide, wide)
    low, high = queries.intervals(slice(0, 40), hardnegatives.packed((turned >= 0).astype(np.uint8)), along, rest)
    products = rows @ anchors.T
    assert (low <= products).all() and (products <= high).all()
    assert (high - low).mean() < 2 * np.sqrt(np.square(rows).sum(1)).mean() * np.sqrt(np.square(anchors).sum(1)).mean()


@pytest.mark.parametrize("largest", [300, 1 << 27])
def test_a_block_with_many_pairs_left_is_multiplied_as_a_whole(monkeypatch, largest):
    """Also where the products are too large for floating point numbers."""
    rng = np.random.default_rng(5)
    rows, anchors = rng.integers(-largest, largest, (50, 16)), rng.integers(-largest, largest, (20, 16))
    wanted = (rows[:, None] * anchors).sum(2)
    few = np.array([3, 3, 49]), np.array([0, 19, 7])
    assert (hardnegatives.products(rows, anchors, *few) == wanted[few]).all()
    monkeypatch.setattr(np, "einsum", None)
    many = np.nonzero(rng.random((50, 20)) < 0.5)
    assert (hardnegatives.products(rows, anchors, *many) == wanted[many]).all()


def test_tables_without_whole_vectors_give_empty_results(spark):
    for rows in (table(spark, []).limit(0), table(spark, []).filter("vec_id < 1005")):
        assert vectorcodes.compress(rows).count() == 0
        assert hardnegatives.mine(rows, "id % 10 = 0").count() == 0
