"""Exact quantiles by narrowing ranges against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from starload.operators.selection import exact_quantiles

SHARES = [0.0, 0.25, 0.5, 0.9, 1.0]
RNG = np.random.default_rng(3)


@pytest.mark.parametrize("values", [
    RNG.random(5000), RNG.lognormal(0, 8, 3001), [4.0] * 900 + [1.0, 9.5], [7.0], [-1e300, 0.0, 1e-300, 3.0]
], ids=["all distinct", "long tail", "one common value", "one row", "far apart"])
def test_quantiles_equal_a_full_sort(spark, values):
    rows = [(float(v),) for v in values] + [(None,), (float("nan"),)]
    found = exact_quantiles(spark.createDataFrame(rows, "x double"), "x", SHARES)
    assert found == pytest.approx(np.quantile(values, SHARES).tolist(), rel=1e-12)


def test_no_values_have_no_quantiles(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "x double"), "x", [0.5]) == [None]
