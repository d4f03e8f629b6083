"""Whitened embeddings: principal components scaled to unit variance.

The covariance is summed by tasks over all vectors.  Its eigenvectors are found in float32, which
is fast, and then corrected in float64: each correction needs matrix products only and doubles the
number of right digits.  Eigenvalues too close together for that are solved again within the few
dimensions that their eigenvectors span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_run_root

OFFSET = 1_000_000


def fixed_point(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``x``, each component as ``floor(scale * c)`` plus a million.

    Rows whose vector is null, empty, or holds a null or non-finite entry are left out.
    Repeated rows and rows without an id stay.
    """
    finite = lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))
    return (embeddings.where((F.size("embedding") > 0) & F.forall("embedding", finite))
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)
                                          + F.lit(OFFSET)).alias("x")))


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with the value of a zero component."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == dimensions).all():
        return flat.reshape(-1, dimensions)
    out = np.full((len(vectors), dimensions), OFFSET, np.int64)
    out[np.arange(dimensions) < lengths[:, None]] = flat
    return out


def _summed(vectors: DataFrame, dimensions: int,
            part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` (a matrix of fixed size) over all batches of vectors.

    Every task adds up its own batches; rows of the matrices are then added by Spark, so only the
    final matrix reaches the caller.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                value = part(_matrix(batch.column("x"), dimensions))
                total = value if total is None else total + value
        if total is not None:
            rows, columns = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows.ravel(), pa.int32()), pa.array(columns.ravel(), pa.int32()),
                 pa.array(total.ravel())], ["i", "j", "v"])

    sums = (vectors.select("x").mapInArrow(add, f"i int, j int, v {kind}")
            .groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas())
    out = np.zeros((sums["i"].max() + 1, sums["j"].max() + 1), sums["v"].dtype)
    out[sums["i"], sums["j"]] = sums["v"]
    return out


def eigenvectors(a: np.ndarray, rounds: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Starts from float32 and applies the correction of Ogita and Aishima in float64.  Each round
    doubles the number of right digits, so few are needed.
    """
    scale = np.abs(a).max()
    if not scale:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    identity = np.eye(len(a))
    for _ in range(rounds):
        r = identity - x.T @ x
        s = x.T @ a @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        unsure = 2 * (np.linalg.norm(off, 2) + np.linalg.norm(a, 2) * np.linalg.norm(r, 2))
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= unsure
        step = np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1, gap))
        x = _solve_clusters(a, x + x @ step, values, unsure)
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    x = x / np.linalg.norm(x, axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def _solve_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, unsure: float) -> np.ndarray:
    """Turn the vectors of each run of close eigenvalues within the space they span."""
    order = np.argsort(values, kind="stable")
    cuts = np.flatnonzero(np.diff(values[order]) > unsure) + 1
    x = x.copy()
    for cluster in np.split(order, cuts):
        if len(cluster) > 1:
            basis = np.linalg.qr(x[:, cluster])[0]
            shift = values[cluster].mean()
            inner = basis.T @ (a @ basis - shift * basis)
            x[:, cluster] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1]
    return x


def whitened(embeddings: DataFrame, root: str, components: int = 16) -> DataFrame:
    """Every usable vector on the first principal components, each scaled to unit variance.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``root`` is a shared folder for the vectors
    that the components are learnt from, each different one once.  Returns one row per vector and
    component: ``vec_id, component`` (from 1), ``n`` (learnt from), ``deviation`` (squared distance
    from the mean, times n squared), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the whitened covariance is from the identity).
    Components without variance are left out, so an empty table or one of equal vectors gives no
    rows.  A d x d matrix is held in memory, for vectors of d entries.
    """
    spark = embeddings.sparkSession
    schema = (f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, component int, n long, "
              "deviation long, whitened double, explained double, identity_error double")
    vectors = fixed_point(embeddings)
    path = f"{root}/fit"
    vectors.select("x").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    n, d = fit.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n:
        return spark.createDataFrame([], schema)
    sums = _summed(fit, d, lambda m: m.sum(axis=0, keepdims=True), "long")[0]
    mean = sums / n
    covariance = _summed(fit, d, lambda m: (m - mean).T @ (m - mean), "double") / n
    values, axes = eigenvectors((covariance + covariance.T) / 2)
    varied = int((values > values[0] * d * np.finfo(float).eps).sum())
    k = min(components, varied)
    if not k:
        return spark.createDataFrame([], schema)
    turn = axes[:, :k] / np.sqrt(values[:k])
    explained = values[:k] / np.trace(covariance)
    again = _summed(fit, d, lambda m: ((m - mean) @ turn).T @ ((m - mean) @ turn), "double") / n
    error = float(np.abs(again - np.eye(k)).max())
    limit = np.iinfo(np.int64).max

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = _matrix(batch.column("x"), d)
            away = n * m - sums
            deviation = (away * away).sum(axis=1)
            if (away.astype(float) ** 2).sum(axis=1).max(initial=0) >= limit:
                raise OverflowError("the squared deviation times n squared exceeds a long")
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(m)), k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(m))),
                 pa.array(np.full(len(m) * k, n)), pa.array(np.repeat(deviation, k)),
                 pa.array(((m - mean) @ turn).ravel()), pa.array(np.tile(explained, len(m))),
                 pa.array(np.full(len(m) * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    embeddings = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return whitened(embeddings, new_run_root(spark, "whitening"))
