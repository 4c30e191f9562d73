"""Model invariants: planted clusters, nearest-centroid fixed point, silhouette,
exact tree Shapley values, PCA against NumPy, split quotas, logistic optimum."""

import itertools
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from walletlens.config import WalletConfig
from walletlens.operators import clustering as cl
from walletlens.operators import explain, reports, risk

COLS = ["a", "b"]


def test_silhouette_four_points(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, 0), (2, 1.0, 0.0, 0), (3, 4.0, 0.0, 1), (4, 5.0, 0.0, 1)], "customer_id long, a double, b double, cluster_id int")
    assert cl.silhouette_exact(df, COLS).first()[0] == pytest.approx(0.746032, abs=1e-6)
    sampled = cl.silhouette_sampled(df, COLS).first()
    assert sampled["silhouette"] == pytest.approx(0.746032, abs=1e-6) and sampled["sample_rows"] == 4


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(1)
    centers = np.array([[0, 0], [10, 0], [0, 10], [10, 10]])
    rows = [(i, *(centers[i % 4] + rng.normal(scale=0.5, size=2)).tolist()) for i in range(400)]
    df = spark.createDataFrame(rows, "customer_id long, a double, b double")
    sweep = cl.kmeans_sweep(df, COLS, WalletConfig(), k_values=[4], restarts=5)
    fit = sweep.fits[4]
    labelled = cl.assign_nearest(df, COLS, fit.centers)
    pairs = labelled.select((F.col("customer_id") % 4).alias("true"), "cluster_id").distinct().count()
    assert pairs == 4
    recomputed = cl.inertia(labelled, COLS).first()["inertia"]
    assert recomputed == pytest.approx(fit.inertia, rel=1e-9)
    means = {r["cluster_id"]: (r["a"], r["b"]) for r in labelled.groupBy("cluster_id").agg(F.avg("a").alias("a"), F.avg("b").alias("b")).collect()}
    for j, c in enumerate(fit.centers):
        assert means[j] == pytest.approx(tuple(c), abs=1e-9)


def test_kmeans_pass_sums_each_start_over_packed_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1000, 2))
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "customer_id long, a double, b double")
    vectors = cl._vectors(df.coalesce(2), COLS)
    assert vectors.count() <= 2
    before = {0: rng.normal(size=(3, 2)), 1: rng.normal(size=(4, 2)), 2: rng.normal(size=(3, 2))}
    after = {i: c + 0.3 for i, c in before.items()}
    got = {(r["config"], r["cluster"]): r for r in cl._lloyd_pass(vectors, after, before, 2)}
    for i in after:
        apart, earlier = (((x[:, None] - c[None]) ** 2).sum(axis=2) for c in (after[i], before[i]))
        label = apart.argmin(axis=1)
        for j in set(label):
            mine, row = label == j, got.pop((i, j))
            assert (row["n"], row["changed"]) == (mine.sum(), (mine & (earlier.argmin(axis=1) != j)).sum())
            assert [row["sse"], row["s0"], row["s1"]] == pytest.approx([apart[mine, j].sum(), *x[mine].sum(axis=0)], rel=1e-9)
    assert not got


def test_kmeans_pass_counts_changes_only_where_earlier_centres_are_given(spark):
    rows = [(i, float(i % 4), 0.0) for i in range(40)]
    vectors = cl._vectors(spark.createDataFrame(rows, "customer_id long, a double, b double"), COLS)
    # The rows at 1 are as near to the first centre as to the second.
    centers = {0: np.array([[0.0, 0.0], [2.0, 0.0]]), 1: np.array([[0.0, 0.0], [2.0, 0.0]])}
    got = {}
    for r in cl._lloyd_pass(vectors, centers, {1: np.array([[0.0, 0.0], [1.0, 0.0]])}, 2, np.float32):
        got[r["config"], r["cluster"]] = (r["n"], r["sse"], r["changed"], r["s0"])
    assert got == {(0, 0): (20, 10.0, 20, 10.0), (0, 1): (20, 10.0, 20, 50.0), (1, 0): (20, 10.0, 10, 10.0), (1, 1): (20, 10.0, 0, 50.0)}


def test_cluster_sizes_bound_the_rows_that_moved():
    assert cl._moved_at_least({0: 5, 1: 5}, {0: 2, 1: 7, 2: 1}) == 3
    assert cl._moved_at_least({0: 5, 1: 5}, {0: 5, 1: 5}) == 0


def test_kmeans_has_no_pass_limit(spark):
    # Evenly spread points converge slowly.
    spread = [(i, float(i), 0.0) for i in range(600)]
    fit = cl.kmeans_sweep(spark.createDataFrame(spread, "customer_id long, a double, b double"), COLS, WalletConfig(), k_values=[6], restarts=3).fits[6]
    labelled = cl.assign_nearest(spark.createDataFrame(spread, "customer_id long, a double, b double"), COLS, fit.centers)
    assert math.isfinite(fit.inertia)
    assert cl.inertia(labelled, COLS).first()["inertia"] == pytest.approx(fit.inertia, rel=1e-9)


def test_split_quotas():
    assert risk.test_quotas({1: 11799, 0: 10212}, 0.2) == {1: 2360, 0: 2043}
    assert sum(risk.test_quotas({1: 11799, 0: 10212}, 0.2).values()) == 4403


def _brute_shapley(f, x, n):
    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for size in range(n):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
                phi[i] += w * (f(set(s) | {i}, x) - f(set(s), x))
    return phi


def test_tree_shapley_matches_brute_force(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.linalg import Vectors

    rng = np.random.default_rng(0)
    rows = []
    for i in range(300):
        x = rng.normal(size=3)
        rows.append((i, int(x[0] + x[1] * x[2] > 0), Vectors.dense(x)))
    df = spark.createDataFrame(rows, ["customer_id", "label", "features"])
    model = GBTClassifier(maxIter=3, maxDepth=3, seed=1).fit(df.withColumn("label", F.col("label").cast("double")))
    trees = explain.tree_tables(spark, model, tempfile.mkdtemp(prefix="walletlens-model-"))

    def conditional(tree_leaves, subset, x):
        total = 0.0
        for leaf in tree_leaves:
            p = leaf.value
            for feat, conds, ratio in zip(leaf.features, leaf.conditions, leaf.cover_ratio):
                if feat in subset:
                    ok = all((x[feat] <= t) if left else (x[feat] > t) for t, left in conds)
                    p *= 1.0 if ok else 0.0
                else:
                    p *= ratio
            total += p
        return total

    xs = np.array([r[2].toArray() for r in rows[:5]])
    for x in xs:
        want = np.zeros(3)
        for weight, _, leaves in trees:
            want += weight * _brute_shapley(lambda s, v: conditional(leaves, s, v), x, 3)
        got = np.zeros(3)
        for weight, _, leaves in trees:
            got += weight * explain._tree_contributions(x[None, :], leaves, 3)[0]
        assert got == pytest.approx(want, abs=1e-9)
    contrib, bias = explain.feature_contributions(spark, model, df, ["x0", "x1", "x2"], tempfile.mkdtemp(prefix="walletlens-model-"))
    from pyspark.ml.functions import vector_to_array

    logit = model.transform(df).select("customer_id", (2 * vector_to_array("rawPrediction")[1]).alias("logit"))
    sums = contrib.groupBy("customer_id").agg(F.sum("contribution").alias("s")).join(logit, "customer_id")
    gaps = [r["s"] + bias - r["logit"] for r in sums.collect()]
    assert len(gaps) == 300 and max(abs(g) for g in gaps) < 1e-9


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(200, 3)) @ np.array([[3.0, 0, 0], [1.0, 1.0, 0], [0, 0.5, 0.2]])
    rows = [(i, *map(float, v)) for i, v in enumerate(base)]
    df = spark.createDataFrame(rows, "customer_id long, f0 double, f1 double, f2 double")
    got = reports.pca_projection(df, ["f0", "f1", "f2"]).orderBy("customer_id").toPandas()
    z = (base - base.mean(axis=0)) / base.std(axis=0)
    _, _, vt = np.linalg.svd(z, full_matrices=False)
    for j in range(2):
        v = vt[j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        assert got[f"pca_dim{j + 1}"].to_numpy() == pytest.approx(z @ v, abs=1e-8)


def test_cluster_centers_equal_fitted_centres(spark):
    rng = np.random.default_rng(2)
    planted = np.array([[0, 0], [8, 0], [0, 8]])
    rows = [(i, *(planted[i % 3] + rng.normal(scale=0.4, size=2)).tolist()) for i in range(300)]
    # One row with a missing value, which clustering treats as 0.
    rows.append((300, None, 0.3))
    df = spark.createDataFrame(rows, "customer_id long, a double, b double")
    fit = cl.kmeans_sweep(df, COLS, WalletConfig(), k_values=[3], restarts=4).fits[3]
    labelled = cl.assign_nearest(df, COLS, fit.centers)
    out = cl.cluster_centers(df, labelled, COLS).collect()
    assert len(out) == 3 * len(COLS)
    sizes = {r["cluster_id"]: r["cluster_rows"] for r in out}
    assert sum(sizes.values()) == len(rows)
    got = {(r["cluster_id"], r["feature"]): r["center"] for r in out}
    for j, c in enumerate(fit.centers):
        for name, v in zip(COLS, c):
            assert got[(j, name)] == pytest.approx(float(v), abs=1e-9)


@pytest.mark.parametrize("block_rows", [40, 8, 2000])
def test_silhouettes_of_several_clusterings_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(130, 2))
    x[5] = x[6]
    labels = np.stack([rng.integers(0, 3, 130), np.r_[0, np.ones(129, int)], np.zeros(130, int)], axis=1)
    rows = [(i, *map(float, x[i]), int(a), int(b), int(c)) for i, (a, b, c) in enumerate(labels)]
    frame = spark.createDataFrame(rows + [(999, 0.0, 0.0, None, None, None)], "customer_id long, a double, b double, three int, lone int, one int")
    got = {r["clustering"]: r["silhouette"] for r in cl.silhouettes(frame, COLS, ["three", "lone", "one"], block_rows=block_rows).collect()}
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    for turn, name in enumerate(["three", "lone"]):
        lab, scores = labels[:, turn], []
        for i in range(130):
            means = {c: d[i, lab == c].sum() / max(1, (lab == c).sum() - (c == lab[i])) for c in set(lab)}
            a, b = means[lab[i]], min(v for c, v in means.items() if c != lab[i])
            scores.append(0.0 if (lab == lab[i]).sum() == 1 else (b - a) / max(a, b))
        assert got[name] == pytest.approx(np.mean(scores), rel=1e-12)
    assert got["one"] is None


def test_exact_silhouette_copies_rows_a_bounded_number_of_times():
    assert [cl._block_count(n, 250_000) for n in (0, 1500, 400_000, 3_000_000)] == [1, 1, 12, 12]
    assert cl._block_count(10_000_000, 250_000) == 40


def test_leaf_contributions_are_looked_up_not_summed_again_for_each_customer(monkeypatch):
    leaf = explain.LeafTerm(2.0, [0, 2], [[(0.5, True)], [(1.0, False), (3.0, True)]], [0.25, 0.5])
    monkeypatch.setattr(explain, "_shapley_weight", None)
    x = np.array([[0.0, 9.0, 2.0], [1.0, 9.0, 2.0], [0.0, 9.0, 4.0], [1.0, 9.0, 0.0]])
    # Shapley values of 2 * a * b, where a and b are 1 on the branch and 0.25 and 0.5 on average.
    expected = [[1.125, 0, 0.625], [-0.375, 0, 0.125], [0.375, 0, -0.625], [-0.125, 0, -0.125]]
    np.testing.assert_allclose(explain._tree_contributions(x, [leaf], 3), expected)
