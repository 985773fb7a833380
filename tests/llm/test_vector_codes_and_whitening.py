"""Vector codes and whitening against plain numpy, on rows made up here with copies and unusable vectors."""

import hashlib
import math

import numpy as np
import pytest

from callscope.llm import jobs, vector_codes, whitening

COLUMNS = "vec_id long, embedding array<double>, label int, code string, vector int, n int"


def made_up_rows(size: int = 300, wide: int = 32) -> list[tuple]:
    """Vectors with few different values, so that parts repeat; copies; odd vectors; a repeated id and one without."""
    rng = np.random.default_rng(4)
    rows = [(i * 3, (rng.integers(-6, 7, wide) / 16 + rng.choice([0, 1e-3], wide)).tolist(), i % 4 or None) for i in range(size)]
    rows += [(5000 + i, rows[1][1], 1) for i in range(40)] + [(6000, rows[2][1], 2), (6000, rows[3][1], 2), (None, rows[4][1], 3)]
    odd = [None, [None] * wide, [math.nan] * wide, [math.inf] * wide, [1.0] * (wide - 1) + [None]]
    return rows + [(7000 + i, v, 1) for i, v in enumerate(odd)] + [(8000, [0.5, -0.25], 1), (8001, [], None)]


def kept(rows: list[tuple], wide: int = 32) -> list[tuple]:
    """Usable rows in the order of their ids, with vectors filled up."""
    good = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    return sorted(((i, np.pad(v, (0, wide - len(v))), label) for i, v, label in good), key=lambda r: (r[0] is None, r[0] or 0, r[1].tolist()))


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], COLUMNS)


@pytest.mark.parametrize("leaves", [7, 8192])
def test_nearest_entries_equal_all_distances(monkeypatch, leaves):
    monkeypatch.setattr(vector_codes, "LEAVES", leaves)
    rng = np.random.default_rng(2)
    rows, entries = rng.integers(-3, 4, (500, 4)), rng.integers(-3, 4, (20, 4))
    distinct, leaf, best, error = vector_codes.assigned(rows, entries)
    distances = ((rows[:, None] - entries) ** 2).sum(2)
    assert (distinct[leaf] == rows).all() and len(distinct) == len({tuple(r) for r in rows.tolist()})
    assert (best[leaf] == distances.argmin(1)).all() and (error[leaf] == distances.min(1)).all()


def test_codes_equal_plain_clustering(spark):
    rows = made_up_rows()
    use = kept(rows)
    cut = np.floor(256 * np.array([v for _, v, _ in use])).astype(int).reshape(len(use), 16, -1)
    books = cut[:64].transpose(1, 0, 2).copy()
    nearest = lambda: ((cut[:, :, None] - books) ** 2).sum(3)
    for _ in range(2):
        best = nearest().argmin(2)
        for part in range(16):
            for entry in set(best[:, part].tolist()):
                own = cut[best[:, part] == entry, part]
                books[part, entry] = own.sum(0) // len(own)
    codes, errors = nearest().argmin(2), nearest().min(2).sum(1)
    by_label = {}
    for (_, _, label), error in zip(use, errors):
        by_label[label] = by_label.get(label, 0) + error
    want = [(i, bytes(code.tolist()).hex(), error, by_label[label]) for (i, _, label), code, error in zip(use, codes, errors)]

    coded, found = vector_codes.compress(frame(spark, rows))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, coded.collect()), key=key) == sorted(want, key=key)
    assert vector_codes.digest(found) == hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


def test_codes_of_small_tables(spark):
    assert vector_codes.compress(frame(spark, []))[0].count() == 0
    assert vector_codes.compress(frame(spark, [(1, None, 1)]))[0].count() == 0
    assert [r["error"] for r in vector_codes.compress(frame(spark, [(1, [], 1), (2, [], 1)]))[0].collect()] == [0, 0]
    huge = vector_codes.compress(frame(spark, [(1, [1e300] * 32, 1), (2, [-1e300] * 32, 1)]), entries=1)[0].collect()
    assert len(huge) == 2 and all(0 < r["error"] <= r["label_error"] for r in huge)


def test_cholesky_and_rotations_give_eigenvectors():
    rng = np.random.default_rng(3)
    for wide, rank in [(1, 1), (7, 7), (20, 5)]:
        square = (half := rng.normal(size=(wide, rank)) * np.geomspace(1, 1e-3, rank)) @ half.T
        factor = whitening.pivoted_cholesky(square)
        assert factor.shape == (wide, rank) and np.allclose(factor @ factor.T, square, atol=1e-14)
        columns = whitening.rotated_to_right_angles(factor)
        values = np.sort((columns ** 2).sum(0))[::-1][:rank]
        assert np.allclose(values, np.linalg.eigvalsh(square)[::-1][:rank], rtol=1e-9)
        apart = columns.T @ columns
        assert np.abs(apart - np.diag(apart.diagonal())).max() < 1e-14 * apart.max()


def test_whitening_equals_plain_eigenvectors(spark):
    use = kept(rows := made_up_rows())
    x = np.floor(64 * np.array([v for _, v, _ in use])).astype(int) + 1_000_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ axes / np.sqrt(values))[:, ::-1]
    got = {}
    for r in whitening.whiten(frame(spark, rows), components=5).collect():
        got.setdefault((r["vec_id"], int(r["deviation"])), {}).setdefault(r["component"], []).append(r)
    assert {r["n"] for parts in got.values() for rows in parts.values() for r in rows} == {len(use)}
    deviations = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    signs = np.sign([got[0, deviations[0]][c][0]["whitened"] * want[0, c - 1] for c in range(1, 6)])
    for (i, _, _), deviation, row in zip(use, deviations, want):
        for c in range(1, 6):
            found = got[i, deviation][c][0]
            assert found["whitened"] == pytest.approx(row[c - 1] * signs[c - 1], abs=1e-9)
            assert found["explained"] == pytest.approx(values[-c] / values.sum()) and found["identity_error"] < 1e-10


def test_whitening_of_small_tables(spark):
    for rows in ([], [(1, None, 1)], [(1, [1.0, 2.0], 1)], [(1, [1.0], 1), (2, [1.0], 1)], [(1, [], 1)]):
        assert whitening.whiten(frame(spark, rows)).count() == 0
    line = whitening.whiten(frame(spark, [(1, [0.0, 0.0], 1), (2, [1.0, 2.0], 1)])).collect()
    assert [(r["component"], abs(r["whitened"])) for r in line] == [(1, pytest.approx(1.0))] * 2


def test_jobs_return_a_row_for_each_vector(spark, sf0001):
    n = spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
    coded, whitened = jobs.compress_embeddings(spark, sf0001), jobs.whiten_embeddings(spark, sf0001)
    assert coded.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and coded.count() == n
    assert whitened.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert whitened.count() == 32 * n
