"""Clustering of the measurable customers.

* ``clustering_matrix``: 13 behaviour features, four of them log-transformed,
  clipped to exact 0.5%/99.5% quantiles and z-scored with the population
  standard deviation.
* ``kmeans_sweep``: Lloyd's k-means for several k, each the best of many
  random starts. All starts of all k advance together: every iteration is one
  pass over the cached customer vectors in which each task assigns its rows
  for every start with NumPy and emits per-cluster sums; Spark adds them up by
  (start, cluster). Only centroids (starts x k x 13 numbers) reach the driver.
* ``silhouette``: Euclidean silhouette, exact over all customers (a blocked
  pass whose cost grows with the square of the customers, for checking) or on
  a bounded uniform sample (the broadcast sample is at most 10,000 rows).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.config import WalletConfig
from walletlens.operators.broadcast import collect_bounded
from walletlens.operators.ranking import group_quantiles

CLUSTER_FEATURES = [
    "recency_days",
    "frequency",
    "monetary",
    "avg_ticket",
    "tenure_days",
    "grocery_pct",
    "electronics_pct",
    "other_pct",
    "payment_pct_abc_bank_credit_card",
    "payment_pct_cash_upi",
    "payment_pct_debit_card",
    "payment_pct_other_bank_credit_card",
    "sow_lifetime",
]
LOGGED_FEATURES = ("recency_days", "frequency", "monetary", "avg_ticket")


def measurable_customers(features: DataFrame, population: DataFrame) -> DataFrame:
    return features.join(
        population.where(F.col("segment_population") == F.lit("Measurable-SoW")).select("customer_id"),
        "customer_id",
        "left_semi",
    )


def logged_features(measurable: DataFrame, columns: list[str] = CLUSTER_FEATURES) -> DataFrame:
    """The clustering features as doubles, ``ln(1 + x)`` for the four skewed ones."""
    return measurable.select(
        "customer_id",
        *[
            (F.log1p(F.col(c).cast("double")) if c in LOGGED_FEATURES else F.col(c).cast("double")).alias(c)
            for c in columns
        ],
    )


def clip_bounds(logged: DataFrame, columns: list[str], lower: float, upper: float) -> dict[str, tuple[float, float]]:
    """Exact clipping quantiles per feature (one small row per feature reaches the driver)."""
    long = logged.unpivot("customer_id", columns, "feature", "value")
    q = group_quantiles(long, ["feature"], "value", [lower, upper]).collect()
    bounds: dict[str, list] = {c: [None, None] for c in columns}
    for row in q:
        bounds[row["feature"]][0 if abs(row["prob"] - lower) < 1e-12 else 1] = row["value"]
    return {c: (v[0], v[1]) for c, v in bounds.items()}


def winsor_bounds_approx(logged: DataFrame, columns: list[str], lower: float, upper: float, accuracy: int = 10_000) -> DataFrame:
    """Approximate clipping bounds for very large customer counts (relative rank error 1/accuracy)."""
    long = logged.unpivot("customer_id", columns, "feature", "value")
    q = long.groupBy("feature").agg(
        F.percentile_approx("value", [lower, upper], accuracy).alias("_q")
    )
    return q.select("feature", F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper"))


@dataclass(frozen=True)
class FeatureScale:
    """How one feature enters the clustering: clipping bounds, then mean and deviation."""

    feature: str
    lower: float | None
    upper: float | None
    mean: float | None
    deviation: float | None


def clipped_features(logged: DataFrame, bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Each feature cut to its bounds; nulls stay null."""
    return logged.select(
        "customer_id",
        *[
            F.when(F.col(c).isNotNull(), F.least(F.greatest(F.col(c), F.lit(low)), F.lit(high))).alias(c)
            if low is not None
            else F.col(c)
            for c, (low, high) in bounds.items()
        ],
    )


def fit_scales(
    measurable: DataFrame, config: WalletConfig, columns: list[str] = CLUSTER_FEATURES
) -> list[FeatureScale]:
    """Clipping bounds of the logged features, and mean and deviation of the clipped ones."""
    logged = logged_features(measurable, columns)
    bounds = clip_bounds(logged, columns, config.clip_lower, config.clip_upper)
    moments = column_moments(clipped_features(logged, bounds), columns)
    return [FeatureScale(c, *bounds[c], *moments[c]) for c in columns]


def scaled_features(measurable: DataFrame, scales: list[FeatureScale]) -> DataFrame:
    """The clustering matrix of any customers under fitted scales."""
    logged = logged_features(measurable, [s.feature for s in scales])
    clipped = clipped_features(logged, {s.feature: (s.lower, s.upper) for s in scales})
    return clipped.select("customer_id", *standardized({s.feature: (s.mean, s.deviation) for s in scales}))


def clustering_matrix(measurable: DataFrame, config: WalletConfig, columns: list[str] = CLUSTER_FEATURES) -> DataFrame:
    """Logged, clipped and standardized features of the measurable customers."""
    return scaled_features(measurable, fit_scales(measurable, config, columns))


def column_moments(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column, nulls skipped."""
    stats = df.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)],
    ).first()
    return {c: (stats[f"m_{i}"], stats[f"s_{i}"]) for i, c in enumerate(columns)}


def standardized(moments: dict[str, tuple[float | None, float | None]]) -> list[Column]:
    """Each column less its mean, over its deviation; a constant or all-null column becomes 0."""
    out = []
    for c, (mean, sd) in moments.items():
        if mean is None or sd is None or not sd > 0:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return out


def standardize(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Centre on the mean and divide by the population standard deviation."""
    keep = keep if keep is not None else [x for x in df.columns if x not in columns]
    return df.select(*keep, *standardized(column_moments(df, columns)))


# -------------------------------------------------------------------- k-means


def _mix64(values: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a fixed pseudo-random map of 64-bit integers."""
    z = values.astype(np.uint64, copy=True)
    with np.errstate(over="ignore"):
        z = z + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return z


@dataclass
class KMeansFit:
    """Best clustering of one k."""

    k: int
    centers: np.ndarray
    inertia: float
    iterations: int
    start: int


@dataclass
class KMeansSweep:
    fits: dict[int, KMeansFit] = field(default_factory=dict)

    def summary(self, spark) -> DataFrame:
        rows = [(k, float(f.inertia)) for k, f in sorted(self.fits.items())]
        return spark.createDataFrame(rows, "k int, inertia double")


# Rows whose distances to every centre are held at once.
_CHUNK_ROWS = 256


def _vectors(matrix: DataFrame, columns: list[str]) -> DataFrame:
    """Ids and vectors as blocks of packed numbers, so that no pass has to take rows apart again."""

    def pack(batches):
        for pdf in batches:
            if len(pdf):
                ids, x = pdf["customer_id"].to_numpy().astype(np.int64), pdf[columns].to_numpy(float)
                yield pd.DataFrame({"ids": [ids.tobytes()], "x": [np.ascontiguousarray(x).tobytes()]})

    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns]
    return matrix.select("customer_id", *filled).mapInPandas(pack, "ids binary, x binary")


def _chunks(batches, dims: int):
    """Ids and vectors of the packed blocks, a bounded number of rows at a time."""
    for pdf in batches:
        for packed_ids, packed in zip(pdf["ids"], pdf["x"], strict=True):
            ids, x = np.frombuffer(packed_ids, np.int64), np.frombuffer(packed, float).reshape(-1, dims)
            for at in range(0, len(ids), _CHUNK_ROWS):
                yield ids[at : at + _CHUNK_ROWS], x[at : at + _CHUNK_ROWS]


def _stacked(centers: dict[int, np.ndarray]) -> list[tuple[list[int], np.ndarray]]:
    """Starts with equally many centres together: their numbers and a (start, centre, feature) array."""
    by_size: dict[int, list[int]] = {}
    for i in sorted(centers):
        by_size.setdefault(len(centers[i]), []).append(i)
    return [(starts, np.stack([centers[i] for i in starts])) for starts in by_size.values()]


def _apart(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Half the squared distance of each (start, centre, row), less the part that is the same for all centres."""
    flat = centers.reshape(-1, centers.shape[2])
    apart = flat @ -x.T
    apart += (flat**2).sum(axis=1)[:, None] / 2
    return apart.reshape(*centers.shape[:2], len(x))


def _members(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Whether each (start, centre, row) belongs together: every row goes to its nearest centre, the lowest index on ties."""
    apart = _apart(x, centers)
    member = apart == apart.min(axis=1)[:, None]
    if np.count_nonzero(member) > len(centers) * len(x):
        member = member.argmax(axis=1)[:, None] == np.arange(centers.shape[1])[:, None]
    return member


def _nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each start and row the nearest centre (lowest index on ties) and the squared distance to it."""
    starts, k, _ = centers.shape
    apart = _apart(x, centers)
    best, label = apart[:, 0].copy(), np.zeros((starts, len(x)), np.int8 if k <= 127 else np.int32)
    for j in range(1, k):
        # Later centres have higher numbers.
        np.maximum(label, (apart[:, j] < best) * label.dtype.type(j), out=label)
        np.minimum(best, apart[:, j], out=best)
    return label, np.maximum(2 * best + (x**2).sum(axis=1), 0)


def _uniform(ids: np.ndarray, salt: int) -> np.ndarray:
    """Deterministic uniform (0, 1) draws keyed by customer id and a salt."""
    h = _mix64(ids.astype(np.int64).view(np.uint64) ^ np.uint64(salt))
    return (h >> np.uint64(11)).astype(np.float64) * (1.0 / 9007199254740992.0) + 1e-300


def _initial_centers(vectors: DataFrame, configs: list[tuple[int, int]], seed: int, dims: int) -> dict[int, np.ndarray]:
    """k-means++ seeding of every start at once.

    Round r picks the r-th centre of each start with probability proportional
    to the squared distance to the nearest centre already chosen (the first
    uniformly). Each round is one pass: every task keeps, per start, the row
    with the smallest exponential race key -ln(u) / weight, and Spark keeps the
    smallest per start.
    """
    kmax = max(k for k, _ in configs)
    chosen: dict[int, list] = {i: [] for i in range(len(configs))}
    salt_base = int(_mix64(np.array([seed], dtype=np.uint64))[0])
    for r in range(kmax):
        # A start that found no further distinct row stays without one.
        active = [i for i, (k, _) in enumerate(configs) if len(chosen[i]) == r < k]
        if not active:
            break
        current = np.array([chosen[i] for i in active], dtype=float).reshape(len(active), r, dims)

        def race(batches, current=current, active=active, r=r):
            first = {}
            for ids, x in _chunks(batches, dims):
                if r:
                    label, weights = _nearest(x, current)
                    # Rows on a centre must weigh exactly nothing.
                    turn, row = np.nonzero(weights < 1e-9 * (1 + (x**2).sum(axis=1)))
                    weights[turn, row] = ((x[row] - current[turn, label[turn, row]]) ** 2).sum(axis=1)
                for turn, i in enumerate(active):
                    u = _uniform(ids, (salt_base + 7919 * i + 104729 * r) & 0xFFFFFFFFFFFFFFFF)
                    w = weights[turn] if r else np.ones(len(x))
                    with np.errstate(divide="ignore"):
                        key = np.where(w > 0, -np.log(u) / w, np.inf)
                    j = int(np.argmin(key))
                    if np.isfinite(key[j]):
                        pick = (float(key[j]), int(ids[j]), x[j].tolist())
                        first[i] = min(first.get(i, pick), pick)
            yield pd.DataFrame([(i, *pick) for i, pick in first.items()], columns=["config", "key", "customer_id", "x"])

        picks = (
            vectors.mapInPandas(race, "config int, key double, customer_id long, x array<double>")
            .groupBy("config")
            .agg(F.min_by(F.struct("key", "customer_id", "x"), F.struct("key", "customer_id")).alias("p"))
            .collect()
        )
        for row in picks:
            chosen[row["config"]].append(list(row["p"]["x"]))
    return {i: np.array(v, dtype=float).reshape(-1, dims) for i, v in chosen.items() if len(v) == configs[i][0]}


def _lloyd_pass(vectors: DataFrame, centers: dict[int, np.ndarray], previous: dict[int, np.ndarray], dims: int, kind=float):
    """One assignment pass for every active start; returns summed statistics per (start, cluster).

    Rows that are new in a cluster are told only for starts with ``previous``
    centres; elsewhere all rows count as new. ``kind`` is the number type in
    which distances are compared.
    """
    known = _stacked({i: c for i, c in centers.items() if i in previous})
    groups = [(starts, c, np.stack([previous[i] for i in starts])) for starts, c in known]
    groups += [(starts, c, None) for starts, c in _stacked({i: c for i, c in centers.items() if i not in previous})]

    def step(batches):
        # Per start and cluster: summed vectors, rows, summed squares, rows that are new in the cluster.
        totals = [np.zeros((*c.shape[:2], dims + 3)) for _, c, _ in groups]
        compared = [(c.astype(kind), None if before is None else before.astype(kind)) for _, c, before in groups]
        for _, x in _chunks(batches, dims):
            x = x.astype(kind)
            counted = np.column_stack([x, np.ones(len(x), kind), (x**2).sum(axis=1)])
            for (c, before), total in zip(compared, totals, strict=True):
                member = _members(x, c)
                total[..., : dims + 2] += (member.reshape(-1, len(x)).astype(kind) @ counted).reshape(*c.shape[:2], -1)
                if before is not None:
                    total[..., dims + 2] += np.count_nonzero(member & ~_members(x, before), axis=2)
        rows = []
        for (starts, centers_of, before), total in zip(groups, totals, strict=True):
            sums, n, squares = total[..., :dims], total[..., dims], total[..., dims + 1]
            sse = np.maximum(squares - 2 * (sums * centers_of).sum(axis=2) + n * (centers_of**2).sum(axis=2), 0)
            changed = n if before is None else total[..., dims + 2]
            for turn, j in zip(*np.nonzero(n), strict=True):
                at = turn, j
                rows.append((starts[turn], int(j), int(n[at]), float(sse[at]), int(changed[at]), sums[at].tolist()))
        yield pd.DataFrame(rows, columns=["config", "cluster", "n", "sse", "changed", "s"])

    schema = "config int, cluster int, n long, sse double, changed long, s array<double>"
    partial = vectors.mapInPandas(step, schema)
    summed = partial.groupBy("config", "cluster").agg(
        F.sum("n").alias("n"),
        F.sum("sse").alias("sse"),
        F.sum("changed").alias("changed"),
        *[F.sum(F.col("s")[d]).alias(f"s{d}") for d in range(dims)],
    )
    return summed.collect()


# Passes during which empty clusters are given new places before they are left empty.
_RESEED_PASSES = 50


def _moved_centers(c: np.ndarray, per: dict[int, tuple], dims: int) -> np.ndarray:
    """The mean of each cluster's rows. An empty cluster gets a place beside the
    centre of the most spread-out cluster, whose rows it then shares."""
    out = np.array([[per[j][f"s{d}"] / per[j]["n"] for d in range(dims)] if j in per else c[j] for j in range(len(c))])
    widest = sorted(per, key=lambda j: (-per[j]["sse"], j))
    for turn, j in enumerate(j for j in range(len(c)) if j not in per):
        wide = widest[turn % len(widest)]
        spread = math.sqrt(per[wide]["sse"] / per[wide]["n"] / dims)
        out[j] = out[wide] + spread * np.where(np.arange(dims) % 2 == turn % 2, 0.5, -0.5)
    return out


def _moved_at_least(before: dict[int, int], after: dict[int, int]) -> float:
    """Fewest rows that can have changed their cluster, given the clusters' sizes before and after."""
    return sum(abs(after.get(j, 0) - before.get(j, 0)) for j in before.keys() | after.keys()) / 2


def _run_starts(
    vectors: DataFrame, centers: dict[int, np.ndarray], dims: int, settled_share: float
) -> dict[int, tuple[np.ndarray, float, int]]:
    """Lloyd passes for all starts at once; centres, inertia and passes of each
    start when at most ``settled_share`` of its rows change their cluster.

    Where some rows may still change, single precision is enough, and changes
    are counted only once the clusters' sizes have nearly stopped to move.
    """
    rough = settled_share > 0
    previous: dict[int, np.ndarray] = {}
    sizes: dict[int, dict[int, int]] = {}
    done: dict[int, tuple[np.ndarray, float, int]] = {}
    passes = 0
    while centers:
        passes += 1
        stats: dict[int, dict[int, tuple]] = {}
        for r in _lloyd_pass(vectors, centers, previous, dims, np.float32 if rough else float):
            stats.setdefault(r["config"], {})[r["cluster"]] = r
        moved, compare = {}, {}
        for i, c in centers.items():
            per = stats.get(i, {})
            changed, rows = sum(r["changed"] for r in per.values()), sum(r["n"] for r in per.values())
            # Rows that coincide can leave a cluster empty for good.
            whole = len(per) == len(c) or passes > _RESEED_PASSES
            if not per or (i in previous and whole and changed <= settled_share * rows):
                done[i] = (c, sum(r["sse"] for r in per.values()), passes)
                continue
            moved[i] = _moved_centers(c, per, dims)
            size = {j: r["n"] for j, r in per.items()}
            if not rough or _moved_at_least(sizes.get(i, {}), size) <= settled_share * rows:
                compare[i] = c
            sizes[i] = size
        previous, centers = compare, moved
    return done


def kmeans_sweep(matrix: DataFrame, columns: list[str], config: WalletConfig, k_values=None, restarts=None) -> KMeansSweep:
    """Best-of-``restarts`` k-means for each k, run to a fixed point of Lloyd's iteration.

    Every start runs until fewer than ``kmeans_settled_share`` of the rows
    change their cluster; the best start of each k then goes on, for as many
    passes as it takes, until none does.
    """
    k_values = list(k_values or config.k_values)
    restarts = restarts or config.kmeans_restarts
    dims = len(columns)
    vectors = _vectors(matrix, columns).persist(StorageLevel.MEMORY_AND_DISK)
    configs = [(k, s) for k in k_values for s in range(restarts)]
    centers = _initial_centers(vectors, configs, config.seed, dims)
    # Starts that could not seed k distinct centres are discarded.
    done: dict[int, tuple[np.ndarray, float, int]] = {
        i: (np.zeros((k, dims)), math.inf, 0) for i, (k, _) in enumerate(configs) if i not in centers
    }
    settled = _run_starts(vectors, centers, dims, config.kmeans_settled_share)
    best = {k: min((i for i in settled if configs[i][0] == k), key=lambda i: (settled[i][1], i), default=None) for k in k_values}
    finals = {i: settled[i][0] for i in best.values() if i is not None}
    done.update(settled)
    for i, (c, sse, passes) in _run_starts(vectors, finals, dims, 0.0).items():
        done[i] = (c, sse, settled[i][2] + passes)
    # Starts that stopped early compete no longer.
    done = {i: done[i] if i in finals or configs[i][0] not in {configs[j][0] for j in finals} else (done[i][0], math.inf, done[i][2]) for i in done}
    vectors.unpersist()
    sweep = KMeansSweep()
    for i, (k, s) in enumerate(configs):
        c, sse, it = done[i]
        if k not in sweep.fits or sse < sweep.fits[k].inertia:
            sweep.fits[k] = KMeansFit(k=k, centers=c, inertia=sse, iterations=it, start=s)
    return sweep


def assign_nearest(matrix: DataFrame, columns: list[str], centers: np.ndarray, out: str = "cluster_id") -> DataFrame:
    """Label each row with the index of its nearest centre (lowest index on ties)."""
    dists = []
    for center in centers:
        terms = [F.pow(F.coalesce(F.col(c), F.lit(0.0)) - F.lit(float(v)), 2) for c, v in zip(columns, center)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        dists.append(total)
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    label: Column = F.lit(len(dists) - 1)
    for j in range(len(dists) - 2, -1, -1):
        label = F.when(dists[j] == best, F.lit(j)).otherwise(label)
    return matrix.withColumn(out, label.cast("int"))


def cluster_centers(matrix: DataFrame, clusters: DataFrame, columns: list[str], cluster: str = "cluster_id") -> DataFrame:
    """Centre of each cluster in the clustering matrix's space, one row per (cluster, feature).

    At k-means' fixed point every centre is the mean of the rows assigned to it,
    so one partial aggregate over the labelled matrix recovers the centres under
    the final cluster numbering; new cardholders are scored by nearest centre.
    """
    labelled = matrix.join(clusters.select("customer_id", cluster), "customer_id")
    means = labelled.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("cluster_rows"),
        *[F.avg(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in columns],
    )
    return means.unpivot([cluster, "cluster_rows"], columns, "feature", "center").select(
        F.col(cluster).cast("int"), "feature", "center", "cluster_rows"
    )


def inertia(labelled: DataFrame, columns: list[str], cluster: str = "cluster_id", group: list[str] | None = None) -> DataFrame:
    """Sum of squared distances to the cluster means, per ``group``."""
    group = list(group or [])
    means = labelled.groupBy(*group, cluster).agg(*[F.avg(c).alias(f"_m_{i}") for i, c in enumerate(columns)])
    joined = labelled.join(means, [*group, cluster])
    sq = None
    for i, c in enumerate(columns):
        term = F.pow(F.col(c) - F.col(f"_m_{i}"), 2)
        sq = term if sq is None else sq + term
    return joined.groupBy(*group).agg(F.sum(sq).alias("inertia"))


# ----------------------------------------------------------------- silhouette

# Twelve blocks meet in 78 pairs.
_BUSY_BLOCKS = 12


def silhouette_sampled(matrix: DataFrame, columns: list[str], cluster: str = "cluster_id", max_rows: int = 10_000, seed: int = 42) -> DataFrame:
    """Silhouette on a uniform sample of ``min(n, max_rows)`` rows, distances within the sample.

    The sample is the ``max_rows`` rows with the smallest seeded hash (a
    top-k, merged from per-task top-k lists). It is collected (bounded) and
    broadcast, and the distance work is spread over the sample's rows.
    """
    spark = matrix.sparkSession
    keyed = matrix.where(F.col(cluster).isNotNull()).withColumn(
        "_h", F.xxhash64(F.lit(seed), F.col("customer_id"))
    )
    sample = keyed.orderBy("_h", "customer_id").limit(max_rows)
    rows = collect_bounded(sample.select("customer_id", cluster, *columns), max_rows, "silhouette sample")
    n = len(rows)
    if n == 0:
        return spark.createDataFrame([(None, 0)], "silhouette double, sample_rows bigint")
    points = np.array([[float(r[c] or 0.0) for c in columns] for r in rows])
    labels = np.array([r[cluster] for r in rows])
    shared = spark.sparkContext.broadcast((points, labels))
    index = spark.createDataFrame([(i,) for i in range(n)], "i int").repartition(max(1, min(64, n // 500 + 1)))

    def score(batches):
        pts, lab = shared.value
        clusters = np.unique(lab)
        for pdf in batches:
            idx = pdf["i"].to_numpy()
            if len(idx) == 0:
                continue
            d = np.sqrt(((pts[idx][:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
            own = lab[idx]
            out = np.zeros(len(idx))
            if len(clusters) > 1:
                means = np.full((len(idx), len(clusters)), np.inf)
                sizes = np.array([(lab == c).sum() for c in clusters])
                for j, c in enumerate(clusters):
                    means[:, j] = d[:, lab == c].sum(axis=1)
                own_j = np.searchsorted(clusters, own)
                own_size = sizes[own_j]
                a = means[np.arange(len(idx)), own_j] / np.maximum(own_size - 1, 1)
                other = means / sizes[None, :]
                other[np.arange(len(idx)), own_j] = np.inf
                b = other.min(axis=1)
                s = (b - a) / np.maximum(a, b)
                s = np.where(own_size <= 1, 0.0, np.nan_to_num(s))
                out = s
            yield pd.DataFrame({"s": out})

    scores = index.mapInPandas(score, "s double")
    has_two = len(set(labels.tolist())) > 1
    return scores.agg(F.avg("s").alias("silhouette")).select(
        (F.col("silhouette") if has_two else F.lit(None).cast("double")).alias("silhouette"),
        F.lit(n).cast("bigint").alias("sample_rows"),
    )


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``x`` to every row of ``y``, summed feature by feature to save memory."""
    total = np.zeros((len(x), len(y)))
    for i in range(x.shape[1]):
        apart = x[:, i, None] - y[None, :, i]
        total += np.square(apart, out=apart)
    return np.sqrt(total, out=total)


def _summed_distances(x: np.ndarray, y: np.ndarray, of_x: np.ndarray, of_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distances to the other side's rows, summed per cluster; never more than a small tile of pairs at once."""
    to_y, to_x = np.zeros((len(x), of_y.shape[1])), np.zeros((len(y), of_x.shape[1]))
    for a in range(0, len(x), 256):
        for b in range(0, len(y), 1024):
            here, there = slice(a, a + 256), slice(b, b + 1024)
            apart = _distances(x[here], y[there])
            to_y[here] += apart @ of_y[there]
            to_x[there] += apart.T @ of_x[here]
    return to_y, to_x


def _block_count(rows: int, block_rows: int) -> int:
    """Enough blocks to keep many tasks busy, but no more than memory asks for: every block copies each row once."""
    return max(1, min(_BUSY_BLOCKS, math.ceil(rows / 2000)), math.ceil(rows / block_rows))


def silhouettes(matrix: DataFrame, columns: list[str], clusterings: list[str], block_rows: int = 250_000) -> DataFrame:
    """Silhouette over every row for several clusterings at once, as (clustering, silhouette).

    ``clusterings`` names columns of cluster ids; a row without an id takes no
    part in that clustering. Rows are cut into hash blocks, and each pair of
    blocks meets in one task, which emits for every row its summed distances to
    the clusters' members in the other block, never the pairs themselves. A block
    holds at most ``block_rows`` rows, and each row is copied once per block. Work
    grows with the square of the rows, so this is for checking the sampled
    estimate rather than for very large populations. A clustering with fewer
    than two clusters has no silhouette.
    """
    ids = F.array(*[F.col(c).cast("int") for c in clusterings])
    point = F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in columns])
    base = matrix.select("customer_id", ids.alias("ids"), point.alias("x")).persist(StorageLevel.MEMORY_AND_DISK)
    members = base.select(F.posexplode("ids").alias("turn", "id")).where("id is not null").groupBy("turn", "id").count()
    sizes = {(r["turn"], r["id"]): r["count"] for r in collect_bounded(members.orderBy("turn", "id"), 10_000, "clusters")}
    place = {key: i for i, key in enumerate(sizes)}
    blocks = _block_count(base.count(), block_rows)
    mine, other = F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = base.select("*", mine.alias("block"), other.alias("other"))

    def member_of(rows: pd.DataFrame) -> np.ndarray:
        out = np.zeros((len(rows), len(sizes)))
        for i, ids in enumerate(rows["ids"]):
            out[i, [place[turn, id] for turn, id in enumerate(ids) if id is not None and id == id]] = 1
        return out

    def block_sums(pair: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        sides = [side for _, side in rows.groupby("block")]
        if len(sides) < len(set(pair)):
            return pd.DataFrame({"customer_id": [], "ids": [], "sums": []})
        points, members = [np.stack(side["x"].to_numpy()) for side in sides], [member_of(side) for side in sides]
        sums = _summed_distances(points[0], points[-1], members[0], members[-1])[: len(sides)]
        return pd.concat([side[["customer_id", "ids"]].assign(sums=list(s)) for side, s in zip(sides, sums, strict=True)])

    def scores(batches):
        for rows in batches:
            sums, own = np.stack(rows["sums"].to_numpy()), member_of(rows) > 0
            count = np.array(list(sizes.values()))
            for turn in range(len(clusterings)):
                at = [i for (t, _), i in place.items() if t == turn]
                inside = own[:, at].any(axis=1)
                mean, size, home = sums[inside][:, at], count[at], own[inside][:, at]
                if len(at) < 2 or not inside.any():
                    continue
                a = (mean / np.maximum(size - 1, 1))[home]
                b = np.where(home, np.inf, mean / size).min(axis=1)
                with np.errstate(invalid="ignore"):
                    s = np.nan_to_num((b - a) / np.maximum(a, b))
                alone = (home * size).sum(axis=1) <= 1
                yield pd.DataFrame({"clustering": clusterings[turn], "s": np.where(alone, 0.0, s)})

    # A block also meets itself; an empty one meets nobody.
    pair = [F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")]
    parts = dealt.groupBy(*pair).applyInPandas(block_sums, "customer_id long, ids array<int>, sums array<double>")
    total = F.array(*[F.sum(F.col("sums")[i]) for i in range(len(sizes))])
    points = parts.groupBy("customer_id", "ids").agg(total.alias("sums"))
    found = points.mapInPandas(scores, "clustering string, s double").groupBy("clustering").agg(F.avg("s").alias("silhouette"))
    names = matrix.sparkSession.createDataFrame([(c,) for c in clusterings], "clustering string")
    return names.join(found, "clustering", "left")


def silhouette_exact(matrix: DataFrame, columns: list[str], cluster: str = "cluster_id") -> DataFrame:
    """Silhouette of one clustering over every row, as a single value."""
    return silhouettes(matrix, columns, [cluster]).select("silhouette")


def select_k(evaluations: DataFrame) -> DataFrame:
    """Mark the k with the highest silhouette; ties go to the smaller k."""
    best = evaluations.orderBy(F.col("silhouette_score").desc_nulls_last(), F.col("k").asc()).first()
    chosen = best["k"] if best is not None else None
    return evaluations.withColumn("selected_k", F.col("k") == F.lit(chosen))
