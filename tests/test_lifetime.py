from datetime import timedelta

import numpy as np
import pytest

from harbor.functions.special import hyp2f1, lgamma


def test_lgamma_matches_python():
    import math
    xs = np.array([1e-3, 0.1, 0.5, 1.0, 2.5, 7.9, 10.0, 123.4, 1e3])
    want = np.array([math.lgamma(x) for x in xs])
    assert np.max(np.abs(lgamma(xs) - want)) < 1e-10


def test_hyp2f1_against_closed_form():
    # 2F1(1, 1; 2; z) = -ln(1 - z) / z
    z = np.array([0.1, 0.5, 0.9])
    assert np.allclose(hyp2f1(1.0, 1.0, 2.0, z), -np.log1p(-z) / z, rtol=1e-12)


def _driver_objective(pdf, ll, u, penalty):
    th = np.exp(np.atleast_2d(u))
    return -ll(pdf, th)[0] / pdf.n.sum() + penalty * np.sum(th ** 2)
