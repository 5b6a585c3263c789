"""Penalised maximum likelihood over a DataFrame, a few Spark jobs per fit.

The data stay distributed.  Each iteration sends a small table of
parameter points to the executors; every partition adds up the
log-likelihood of its rows at every point (numpy over Arrow batches) and a
global sum brings back one number per point.  The points are a finite-
difference stencil (value, gradient and Hessian) around each of a few
damped Newton steps, so one job both picks the best step and prepares the
next one.  Parameters are positive and optimised in log space.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harbor.session import ship_package

LogLik = Callable[[pd.DataFrame, np.ndarray], np.ndarray]
"""(rows, params of shape (points, d)) -> summed weighted log-likelihood per point."""

_STEP = 1e-4
_DAMPING = (0.0, 1e-3, 1e-1, 10.0, 1e3)


@dataclass
class FitResult:
    params: np.ndarray
    objective: float
    iterations: int
    converged: bool


def _sum_at_points(data: DataFrame, loglik: LogLik, points: np.ndarray,
                   weight_col: str) -> np.ndarray:
    """Σ weight·ll over all rows at every point, computed on the executors."""
    pts = points.copy()
    ship_package(data.sparkSession)

    def partial(batches):
        acc = np.zeros(len(pts))
        for pdf in batches:
            if len(pdf):
                acc += loglik(pdf, pts)
        yield pd.DataFrame({"point": np.arange(len(pts), dtype=np.int32), "s": acc})

    sums = (data.mapInPandas(partial, "point int, s double")
            .groupBy("point").agg(F.sum("s").alias("s")).collect())
    out = np.full(len(pts), np.nan)
    for r in sums:
        out[r["point"]] = r["s"]
    return out


def _stencil(u: np.ndarray) -> np.ndarray:
    d = len(u)
    pts = [u]
    for i in range(d):
        for sgn in (1.0, -1.0):
            p = u.copy()
            p[i] += sgn * _STEP
            pts.append(p)
    for i in range(d):
        for j in range(i + 1, d):
            p = u.copy()
            p[i] += _STEP
            p[j] += _STEP
            pts.append(p)
    return np.array(pts)


def _derivatives(f: np.ndarray, d: int) -> tuple[float, np.ndarray, np.ndarray]:
    f0 = f[0]
    plus = f[1:1 + 2 * d:2]
    minus = f[2:2 + 2 * d:2]
    g = (plus - minus) / (2 * _STEP)
    h = np.zeros((d, d))
    for i in range(d):
        h[i, i] = (plus[i] - 2 * f0 + minus[i]) / _STEP ** 2
    k = 1 + 2 * d
    for i in range(d):
        for j in range(i + 1, d):
            h[i, j] = h[j, i] = (f[k] - plus[i] - plus[j] + f0) / _STEP ** 2
            k += 1
    return f0, g, h


def minimise_penalised(data: DataFrame, loglik: LogLik, start_grid: np.ndarray,
                       penalty: float, weight_col: str = "n", max_iter: int = 60,
                       tol: float = 1e-11) -> FitResult:
    """Minimise −mean(ll) + penalty·Σθ² over positive parameters θ.

    ``data`` holds sufficient statistics with a row weight ``weight_col``.
    ``start_grid`` (points × d, natural scale) is scanned first and the best
    point starts the damped Newton iterations.
    """
    data = data.cache()
    total = data.agg(F.sum(weight_col)).first()[0]
    if not total:
        raise ValueError("no rows to fit")

    def objective(points_u: np.ndarray) -> np.ndarray:
        theta = np.exp(points_u)
        s = _sum_at_points(data, loglik, theta, weight_col)
        return -s / total + penalty * np.sum(theta ** 2, axis=1)

    grid_u = np.log(np.asarray(start_grid, dtype=float))
    grid_f = objective(grid_u)
    grid_f = np.where(np.isfinite(grid_f), grid_f, np.inf)
    u = grid_u[int(np.argmin(grid_f))]
    d = len(u)
    f = objective(_stencil(u))
    f0, g, h = _derivatives(f, d)
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        steps = []
        scale = max(1.0, float(np.max(np.abs(np.diag(h)))))
        for lam in _DAMPING:
            try:
                step = -np.linalg.solve(h + lam * scale * np.eye(d), g)
            except np.linalg.LinAlgError:
                continue
            if np.all(np.isfinite(step)) and float(g @ step) < 0:
                steps.append(np.clip(step, -2.0, 2.0))
        if not steps:
            steps = [-g / max(1.0, float(np.linalg.norm(g)))]
        cands = [u + s for s in steps]
        pts = np.vstack([_stencil(c) for c in cands])
        vals = objective(pts).reshape(len(cands), -1)
        vals = np.where(np.isfinite(vals), vals, np.inf)
        best = int(np.argmin(vals[:, 0]))
        if not vals[best, 0] < f0:
            converged = float(np.max(np.abs(g))) < 1e-6
            break
        improvement = f0 - vals[best, 0]
        u = cands[best]
        f0, g, h = _derivatives(vals[best], d)
        if improvement <= tol * max(1.0, abs(f0)):
            converged = True
            break
    data.unpersist()
    return FitResult(np.exp(u), float(f0), it, converged)
