"""Per-customer explanations of the boosted trees: path-dependent tree Shapley values.

For one tree, the expected prediction given the features in a set S (taking
the covered share of the training rows down a branch on a feature outside S)
is a sum over leaves of: leaf value x product over the leaf's path of
(x follows the branch, for path features in S) or (child cover / parent
cover, otherwise). Each leaf term depends only on the few distinct features
on its path (at most the tree depth), so its Shapley values are an exact sum
over at most 2^depth subsets, worked out once for each set of followed
branches and then looked up per customer. Summed over leaves and trees (times the tree
weights and the factor 2 that turns the ensemble margin into log-odds) this
is the path-dependent tree Shapley decomposition of the decline log-odds.

The tree tables come from the saved model's node data; they are bounded by
trees x 2^(depth + 1) nodes and are broadcast. The per-customer work runs on
Arrow batches spread over the customers.
"""

from __future__ import annotations

import itertools
import math
import os
import uuid
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.operators.broadcast import collect_bounded


@dataclass
class LeafTerm:
    value: float
    features: list[int]
    # per distinct feature: list of (threshold, goes_left) conditions
    conditions: list[list[tuple[float, bool]]]
    cover_ratio: list[float]
    # per distinct feature: its contribution for each set of features whose conditions are met
    contributions: np.ndarray = field(init=False)

    def __post_init__(self):
        self.contributions = _leaf_contributions(self)


def _shapley_weight(size: int, total: int) -> float:
    return math.factorial(size) * math.factorial(total - size - 1) / math.factorial(total)


def tree_tables(spark: SparkSession, model, model_dir: str, max_nodes: int = 1_000_000):
    """Save the model, read its node table back and build the leaf terms of each tree."""
    path = os.path.join(model_dir, f"boosted-trees-{uuid.uuid4().hex[:12]}")
    model.write().save(path)
    nodes = collect_bounded(
        spark.read.parquet(os.path.join(path, "data")).select(
            "treeID",
            F.col("nodeData.id").alias("id"),
            F.col("nodeData.prediction").alias("prediction"),
            F.col("nodeData.impurityStats")[0].alias("cover"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.col("nodeData.split.featureIndex").alias("feature"),
            F.col("nodeData.split.leftCategoriesOrThreshold").alias("threshold"),
        ),
        max_nodes,
        "tree nodes",
    )
    by_tree: dict[int, dict[int, object]] = {}
    for n in nodes:
        by_tree.setdefault(n["treeID"], {})[n["id"]] = n
    weights = list(model.treeWeights)
    trees = []
    for tree_id in sorted(by_tree):
        table = by_tree[tree_id]
        leaves: list[LeafTerm] = []
        root_cover = table[0]["cover"]
        expected = 0.0

        def walk(node_id, path):
            nonlocal expected
            node = table[node_id]
            if node["left"] is None or node["left"] < 0:
                features = sorted({f for f, _, _, _ in path})
                conditions = [[(t, left) for f, t, left, _ in path if f == feat] for feat in features]
                ratio = [float(np.prod([r for f, _, _, r in path if f == feat])) for feat in features]
                leaves.append(LeafTerm(node["prediction"], features, conditions, ratio))
                expected += node["prediction"] * node["cover"] / root_cover
                return
            threshold = float(node["threshold"][0])
            for child, goes_left in ((node["left"], True), (node["right"], False)):
                ratio = table[child]["cover"] / node["cover"] if node["cover"] else 0.0
                walk(child, path + [(node["feature"], threshold, goes_left, ratio)])

        walk(0, [])
        trees.append((weights[tree_id], expected, leaves))
    return trees


def _leaf_contributions(leaf: LeafTerm) -> np.ndarray:
    """Contribution of each path feature (first index) for every set of features whose
    conditions a row may meet: bit j of the second index stands for feature j."""
    m = len(leaf.features)
    met = [(np.arange(2**m) >> j & 1).astype(float) for j in range(m)]
    table = np.zeros((m, 2**m))
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            for subset in itertools.combinations(others, size):
                term = np.full(2**m, _shapley_weight(size, m))
                for j in others:
                    term = term * (met[j] if j in subset else leaf.cover_ratio[j])
                table[i] += term
        table[i] *= leaf.value * (met[i] - leaf.cover_ratio[i])
    return table


def _tree_contributions(x: np.ndarray, leaves: list[LeafTerm], n_features: int) -> np.ndarray:
    """Summed contributions of the leaves, looked up by which path features each row follows."""
    columns = np.ascontiguousarray(x.T)
    phi = np.zeros((n_features, len(x)))
    for leaf in leaves:
        met = np.zeros(len(x), np.intp)
        for j, (feat, conds) in enumerate(zip(leaf.features, leaf.conditions)):
            ok = np.ones(len(x), dtype=bool)
            for threshold, goes_left in conds:
                ok &= (columns[feat] <= threshold) if goes_left else (columns[feat] > threshold)
            met |= ok.astype(np.intp) << j
        for feat, by_met in zip(leaf.features, leaf.contributions):
            phi[feat] += by_met[met]
    return phi.T


def feature_contributions(
    spark: SparkSession, model, encoded: DataFrame, names: list[str], model_dir: str
) -> tuple[DataFrame, float]:
    """Long frame (customer_id, feature_name, contribution) in log-odds, and the bias."""
    trees = tree_tables(spark, model, model_dir)
    bias = 2.0 * sum(w * e for w, e, _ in trees)
    # The factor 2 turns the ensemble margin into log-odds.
    forest = [replace(leaf, value=2.0 * weight * leaf.value) for weight, _, leaves in trees for leaf in leaves]
    shared = spark.sparkContext.broadcast(forest)
    n_features = len(names)

    def explain(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(float)
            phi = _tree_contributions(x, shared.value, n_features)
            ids = pdf["customer_id"].to_numpy()
            yield pd.DataFrame(
                {
                    "customer_id": np.repeat(ids, n_features),
                    "feature_name": np.tile(np.array(names, dtype=object), len(ids)),
                    "contribution": phi.reshape(-1),
                }
            )

    from pyspark.ml.functions import vector_to_array

    rows = encoded.select("customer_id", vector_to_array("features").alias("x"))
    out = rows.mapInPandas(explain, "customer_id long, feature_name string, contribution double")
    return out, bias


def top_drivers(contributions: DataFrame, count: int = 3) -> DataFrame:
    """The ``count`` features with the largest absolute contribution per customer,
    ties by feature name. Each customer's list holds one entry per encoded
    feature, a bound fixed by the model."""
    ranked = contributions.groupBy("customer_id").agg(
        F.sort_array(
            F.collect_list(F.struct((-F.abs("contribution")).alias("k"), "feature_name", "contribution"))
        ).alias("_all")
    )
    cols = ["customer_id"]
    for i in range(count):
        cols.append(F.col("_all")[i]["feature_name"].alias(f"top_shap_driver_{i + 1}"))
        cols.append(F.col("_all")[i]["contribution"].alias(f"top_shap_impact_{i + 1}"))
    return ranked.select(*cols)


def driver_importance(contributions: DataFrame, top: int = 15) -> DataFrame:
    """The ``top`` features by mean absolute contribution, rank 1 the largest (a top-k report)."""
    means = contributions.groupBy("feature_name").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    best = means.orderBy(F.col("mean_abs_contribution").desc(), "feature_name").limit(top).collect()
    spark = contributions.sparkSession
    rows = [(r["feature_name"], float(r["mean_abs_contribution"]), i + 1) for i, r in enumerate(best)]
    return spark.createDataFrame(rows, "feature_name string, mean_abs_contribution double, rank int")
