"""Approximate nearest neighbours through learned partitions.

A sample of the vectors is linked to a neighbour graph, the graph is cut into
balanced parts with few links between them, and a small neural network learns
to tell a vector's part. Every vector is then filed under its most likely part;
a query is compared exactly with the vectors of its several most likely parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from walletlens.llm.common import stored

# Rows of one part that are compared in one group; larger parts are cut into blocks.
_BLOCK = 20_000


@dataclass
class Router:
    """Two-layer network from vectors to the log-odds of the parts."""

    mean: np.ndarray
    scale: float
    layers: list[np.ndarray]

    def parts(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most likely parts of each vector, likeliest first."""
        hidden = np.maximum(0, (vectors - self.mean) / self.scale @ self.layers[0] + self.layers[1])
        return np.argsort(-(hidden @ self.layers[2] + self.layers[3]), axis=1, kind="stable")[:, :count]


def neighbour_graph(x: np.ndarray, links: int) -> np.ndarray:
    """For each row its ``links`` nearest other rows."""
    out, norms = np.zeros((len(x), links), np.int64), (x**2).sum(1)
    for at in range(0, len(x), 1000):
        far = norms - 2 * x[at : at + 1000] @ x.T
        far[np.arange(len(far)), np.arange(at, at + len(far))] = np.inf
        out[at : at + 1000] = np.argpartition(far, links, axis=1)[:, :links]
    return out


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, passes: int = 12, slack: float = 1.15) -> np.ndarray:
    """Cut the graph into ``parts`` (a power of two) groups of at most ``slack`` times the mean size.

    Halving along main directions gives even groups to start from; rows then
    move to the group of most of their neighbours while there is room.
    """
    part = np.zeros(len(x), np.int64)
    for _ in range(int(np.log2(parts))):
        fresh = part * 2
        for p in np.unique(part):
            rows = np.flatnonzero(part == p)
            centred = x[rows] - x[rows].mean(0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            fresh[rows[np.argsort(along, kind="stable")[len(rows) // 2 :]]] += 1
        part = fresh
    room = int(np.ceil(slack * len(x) / parts))
    for _ in range(passes):
        votes = np.zeros((len(x), parts), np.int32)
        np.add.at(votes, (np.repeat(np.arange(len(x)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for row in np.argsort(-gain, kind="stable"):
            if gain[row] <= 0:
                break
            if sizes[best[row]] < room:
                sizes[part[row]] -= 1
                sizes[best[row]] += 1
                part[row] = best[row]
                moved += 1
        if not moved:
            break
    return part


def fit_router(x: np.ndarray, parts: int, links: int = 10, hidden: int = 128, epochs: int = 40, seed: int = 5) -> Router:
    """Learn the parts of the sample ``x``; a row's targets are its own and its neighbours' parts."""
    rng = np.random.default_rng(seed)
    mean, scale = x.mean(0), float(x.std()) or 1.0
    if len(x) > links and parts > 1:
        graph = neighbour_graph(x, links)
        part = balanced_parts(x, graph, parts)
        target = np.zeros((len(x), parts))
        np.add.at(target, (np.repeat(np.arange(len(x)), links), part[graph].ravel()), 0.5 / links)
        target[np.arange(len(x)), part] += 0.5
    else:
        target, epochs = np.full((len(x), parts), 1 / parts), 0
    z = (x - mean) / scale
    layers = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.05, (hidden, parts)), np.zeros(parts)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            rows, step = order[at : at + 256], step + 1
            h = np.maximum(0, z[rows] @ layers[0] + layers[1])
            out = h @ layers[2] + layers[3]
            p = np.exp(out - out.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - target[rows]) / len(rows)
            back = (error @ layers[2].T) * (h > 0)
            for w, g, (m, v) in zip(layers, (z[rows].T @ back, back.sum(0), h.T @ error, error.sum(0)), moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g**2 - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Router(mean, scale, layers)


def needed_probes(router: Router, x: np.ndarray, parts: int, recall: float, k: int = 10, tests: int = 1000) -> int:
    """How many parts to search so that the first rows of ``x`` find ``recall`` of their nearest among the others."""
    asked, others = x[: min(tests, len(x) // 4)], x[min(tests, len(x) // 4) :]
    if parts == 1 or len(others) <= k or not len(asked):
        return parts
    far = (others**2).sum(1) - 2 * asked @ others.T
    true = router.parts(others, 1)[:, 0][np.argpartition(far, k, axis=1)[:, :k]]
    place = np.take_along_axis(np.argsort(router.parts(asked, parts), axis=1), true, axis=1)
    return int(np.quantile(place, recall, method="higher")) + 1


def usable_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and ``vector`` (doubles) of rows with a finite, non-zero ``embedding`` of the usual length."""
    sound = lambda v: F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & sound("vector") & F.exists("vector", lambda x: x != 0))
    usual = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("vector") == (usual["n"] if usual else 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 1))


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``rows`` to each query, by exact distance and then id."""
    ids, x = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
    norms = (x**2).sum(1)
    out = []
    for at in range(0, len(queries), 64):
        part = queries.iloc[at : at + 64]
        q = _matrix(part["vector"])
        rough = norms - 2 * q @ x.T + (q**2).sum(1)[:, None]
        for query, vector, far in zip(part["query_id"], q, rough, strict=True):
            far[ids == query] = np.inf
            bound = np.partition(far, k - 1)[k - 1] if len(far) > k else np.inf
            # Rounding may misplace near ties, so all of them are measured exactly.
            near = np.flatnonzero((far <= bound + 1e-9 * (norms.max() + vector @ vector)) & (ids != query))
            score = np.sqrt(((x[near] - vector) ** 2).sum(1))
            first = np.lexsort([ids[near], score])[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][first], "score": score[first]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95, part_rows: int = 1000, max_parts: int = 256, max_sample: int = 12_000
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest rows found for each query.

    ``rows`` and ``queries`` have vec_id and embedding; a row is never its own
    neighbour. Nearness is Euclidean distance in double precision, ties go to
    the smaller id. Null, zero and non-finite vectors take no part. The number
    of parts, a power of two, follows the number of rows, ``part_rows`` each,
    up to ``max_parts``; the router learns from at most ``max_sample`` rows. As
    many parts are searched as a test on that sample needs for ``recall``. A
    query whose parts hold fewer than ``k`` rows is compared with every row.
    """
    vectors = stored(usable_vectors(rows), "vectors")
    total = vectors.count()
    parts = 1 << max(0, min(max_parts, total // part_rows).bit_length() - 1)
    sample = vectors.orderBy(F.xxhash64(F.lit("sample"), "vec_id"), "vec_id").limit(max_sample).select("vector").toPandas()
    points = _matrix(sample["vector"])
    # The first rows stay out of the fit, to test the router on.
    router = fit_router(points[len(points) // 12 :], parts)
    probes = needed_probes(router, points, parts, recall, k, len(points) // 12)

    def route(name: str, count: int):
        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    chosen = router.parts(_matrix(batch["vector"]), count)
                    part = batch.loc[batch.index.repeat(chosen.shape[1])]
                    yield part.assign(part=chosen.ravel().astype("int32"))[["part", name, "vector"]]

        return scan

    filed = stored(vectors.mapInPandas(route("vec_id", 1), "part int, vec_id long, vector array<double>"), "filed-vectors")
    sizes = filed.groupBy("part").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    # One row per part, at most max_parts.
    sizes = F.broadcast(stored(sizes, "part-sizes"))
    spread = lambda column, salt: F.pmod(F.xxhash64(F.lit(salt), column), F.col("blocks")).cast("int")
    blocked = filed.join(sizes, "part").withColumn("block", spread("vec_id", "rows"))
    asked = usable_vectors(queries).withColumnRenamed("vec_id", "query_id")

    def search(asked: DataFrame, count: int) -> DataFrame:
        routed = asked.mapInPandas(route("query_id", count), "part int, query_id long, vector array<double>").join(sizes, "part")
        routed = routed.withColumn("turn", spread("query_id", "queries")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
        # Many queries of one large part are dealt over several groups as well.
        candidates = blocked.withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
        keys = ["part", "block", "turn"]
        found = (
            routed.groupBy(*keys)
            .cogroup(candidates.groupBy(*keys))
            .applyInPandas(lambda q, x: _nearest(q, x, k), "query_id long, vec_id long, score double")
        )
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = stored(search(asked, probes), "neighbours")
    short = found.groupBy("query_id").count().where(F.col("count") >= min(k, total - 1))
    missing = stored(asked.join(short, "query_id", "left_anti"), "short-queries")
    if parts > probes and not missing.isEmpty():
        found = found.join(missing, "query_id", "left_anti").unionByName(search(missing, parts))
    return found
