"""Whitening against numpy's eigenvectors and plain sums, on vectors made up for these tests."""

import numpy as np
import pytest

from cadenza.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, whitened int"


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1, 0], [1, 1, 1, 1], [9, 9, 9, 1, 1], [1e6, 1, 1e-6, 0, 0], [2, 1, 1, 1, 0], [7]], ids=str)
def test_components_match_eigenvectors(values):
    random = np.random.default_rng(1).standard_normal((len(values),) * 2)
    basis, _ = np.linalg.qr(random)
    matrix = basis @ np.diag(np.array(values, float)) @ basis.T
    found, axes = whitening.principal_components(matrix, len(values))
    order = np.argsort(-found)
    assert np.allclose(found[order], values, atol=1e-13 * max(values))
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-12 * max(values))


def test_report_matches_plain_sums(spark, tmp_path):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((50, 6)) * [3, 2, 1, .7, .5, .1]).astype(np.float32).tolist()
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)] + [(90, vectors[3], "x", 1), (None, vectors[4], None, 1), (7, vectors[7], "x", 1)]
    odd = [(91, None, "x", 1), (92, [1.0, None] + [0.0] * 4, "x", 1), (93, [float("nan")] * 6, "x", 1),
           (94, [float("-inf")] * 6, "x", 1), (95, [], "x", 1)]
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitening_report(spark, str(tmp_path)).collect()
    x = np.floor(np.array(vectors, np.float64) * 256).astype(np.int64)
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {50}
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 50)
    ids = [i for i, *_ in rows]
    for k in range(1, 5):
        mine = {r.vec_id: r for r in got if r.component == k}
        expected = centred @ axes[:, -k] / np.sqrt(values[-k])
        sign = np.sign(expected[0] * mine[0].whitened)
        assert np.allclose([mine[i].whitened * sign for i in range(50)], expected, atol=1e-9)
        assert mine[90].whitened == mine[3].whitened and mine[None].whitened == mine[4].whitened
        assert mine[0].explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        assert mine[0].deviation == sum(int(50 * a - s) ** 2 for a, s in zip(x[0], x.sum(axis=0)))
        assert mine[0].identity_error < 1e-9 and set(mine) == set(ids)


def test_vectors_that_do_not_vary_have_no_components(spark, tmp_path):
    rows = [(1, [1.0, 2.0], "x", 1), (2, [1.0, 2.0], "x", 1)]
    for name, kept in (("equal", rows), ("none", [])):
        spark.createDataFrame(kept, SCHEMA).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitening.whitening_report(spark, f"{tmp_path}/{name}").count() == 0
    # Two vectors vary along one line only.
    line = spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (2, [3.0, 5.0], "x", 1)], SCHEMA)
    assert whitening.fit_whitening(whitening.usable_vectors(line)).explained == pytest.approx([1.0])
    with pytest.raises(ValueError):
        whitening.fit_whitening(whitening.usable_vectors(line.union(spark.createDataFrame([(3, [1.0], "x", 1)], SCHEMA))))
