"""Special functions for the purchase models, vectorised with numpy.

numpy has no log-gamma, so it is computed by shifting the argument up by 8
with the recurrence Γ(x+1) = xΓ(x) and applying Stirling's series, which
is accurate to about 1e-12 for positive arguments.  The Gauss
hypergeometric function is summed term by term until the terms vanish.
"""

from __future__ import annotations

import numpy as np

_HALF_LN_2PI = 0.5 * np.log(2.0 * np.pi)


def lgamma(x: np.ndarray | float) -> np.ndarray:
    """ln Γ(x) for x > 0."""
    x = np.asarray(x, dtype=float)
    shift = np.zeros_like(x)
    z = x.copy()
    for _ in range(8):
        shift += np.log(z)
        z = z + 1.0
    zi = 1.0 / z
    zi2 = zi * zi
    series = zi * (1.0 / 12 - zi2 * (1.0 / 360 - zi2 * (1.0 / 1260 - zi2 / 1680)))
    return (z - 0.5) * np.log(z) - z + _HALF_LN_2PI + series - shift


def hyp2f1(a: np.ndarray, b: np.ndarray, c: np.ndarray, z: np.ndarray,
           tol: float = 1e-15, max_terms: int = 200_000) -> np.ndarray:
    """Gauss 2F1(a, b; c; z) for 0 <= z < 1 by its power series."""
    a, b, c, z = np.broadcast_arrays(*(np.asarray(v, dtype=float) for v in (a, b, c, z)))
    term = np.ones(a.shape)
    total = np.ones(a.shape)
    active = np.ones(a.shape, dtype=bool)
    n = 0
    while active.any() and n < max_terms:
        idx = np.nonzero(active)[0] if a.ndim else None
        if idx is None:
            term = term * (a + n) * (b + n) / ((c + n) * (n + 1)) * z
            total = total + term
            n += 1
            if abs(term) <= tol * abs(total):
                break
            continue
        t = term[idx] * (a[idx] + n) * (b[idx] + n) / ((c[idx] + n) * (n + 1)) * z[idx]
        term[idx] = t
        total[idx] += t
        done = np.abs(t) <= tol * np.abs(total[idx])
        active[idx[done]] = False
        n += 1
    return total
