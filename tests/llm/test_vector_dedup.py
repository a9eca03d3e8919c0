"""Near-duplicate vectors against a comparison of all pairs in double precision."""

import numpy as np
import pytest

from lexirank.llm.vector_dedup import close_pairs, near_duplicate_vectors, quantised

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def _links(rows, threshold=0.98):
    """id -> (links, smallest id reachable), from every pair of rows."""
    units = {}
    for id_, vector, label, _ in rows:
        if vector and label is not None and None not in vector and np.isfinite(vector).all() and any(vector):
            x = np.array(vector, np.float32).astype(float)
            units[id_] = label, x / np.linalg.norm(x)
    near = {a: {b for b in units if b != a and units[a][0] == units[b][0] and len(units[a][1]) == len(units[b][1])
                and units[a][1] @ units[b][1] >= threshold} for a in units}
    found = {}
    for id_, *_ in rows:
        seen, todo = {id_}, [id_]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        found[id_] = (len(near.get(id_, ())), min(seen))
    return found


def _vectors(seed, count, dims):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(count // 8, dims))
    chosen = centres[draw.integers(0, len(centres), count)]
    return chosen + draw.normal(size=chosen.shape) * draw.choice([0, 0.02, 0.1, 0.14, 0.3], (count, 1))


@pytest.mark.parametrize("part", [16, 2048])
def test_equals_all_pairs(spark, part):
    rows = [(i, [float(x) for x in v.astype(np.float32)], i % 3 if i % 11 else 0, "") for i, v in enumerate(_vectors(1, 300, 24))]
    rows += [(1000 + i, rows[7][1], rows[7][2], "") for i in range(50)]
    rows += [(2000 + i, [3 * x for x in rows[9][1]], rows[9][2], "") for i in range(3)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), part=part).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == _links(rows)
    assert len(found) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_odd_vectors_link_with_nothing(spark):
    one = [1.0, 2.0]
    rows = [(1, one, 0, ""), (2, one, None, ""), (3, one, None, ""), (4, None, 0, ""), (5, [], 0, ""), (6, [0.0, 0.0], 0, ""), (7, [0.0, -0.0], 0, ""),
            (8, [1.0, None], 0, ""), (9, [float("nan"), 1.0], 0, ""), (10, [float("inf"), 1.0], 0, ""), (11, [1.0, 2.0, 0.0], 0, ""), (12, [2.0, 4.0], 0, "")]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (0, i, True) for i in range(2, 12)} | {1: (1, 1, True), 12: (1, 1, False)}
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_ids_keep_their_own_vectors(spark):
    rows = [(1, [1.0, 0.0], 0, ""), (1, [0.0, 1.0], 0, ""), (2, [0.0, 2.0], 0, ""), (1, [1.0, 0.0], 0, "")]
    found = sorted(tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(1, 1, 1, True)] * 3 + [(2, 1, 1, False)]


def test_bounds_hold_and_long_vectors_are_exact():
    units = _vectors(3, 200, 3000)
    units /= np.linalg.norm(units, axis=1)[:, None]
    codes, scales, errors = quantised(units)
    near, true = (codes.astype(float) @ codes.T) * np.outer(scales, scales), units @ units.T
    assert (np.abs(near - true) <= errors[:, None] + (1 + errors[:, None]) * errors).all()
    for threshold in (0.5, 0.98):
        found = np.concatenate([linked for _, linked in close_pairs(units, units, threshold, rows=64, pairs=100)])
        assert (found == (true >= threshold))[np.abs(true - threshold) > 1e-12].all()
