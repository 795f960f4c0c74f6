"""What each playing metric tells about a team's points when the others are held equal."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need only NumPy and pandas: the solver is sent by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METRICS = ("possession", "shots", "shots_on_target", "fouls", "offsides")
#: Least eigenvalue of the metrics' correlation matrix; below it, one metric is taken as a linear function of the others.
LEAST_EIGENVALUE = 1e-10


def standardized_fit(deviations: np.ndarray) -> tuple[np.ndarray, float] | None:
    """Coefficients and explained share of the last variable's least-squares fit on the others, all scaled to deviation 1.

    ``deviations`` holds the sums of products of deviations from the means.  None if the fit is not unique.
    """
    scale = np.sqrt(np.diag(deviations))
    if not (scale > 0).all():
        return None
    r = deviations / np.outer(scale, scale)
    if np.linalg.eigvalsh(r[:-1, :-1])[0] < LEAST_EIGENVALUE:
        return None
    beta = np.linalg.solve(r[:-1, :-1], r[:-1, -1])
    return beta, float(np.clip(beta @ r[:-1, -1], 0, 1))


def points_drivers(profile: DataFrame) -> DataFrame:
    """Standardised regression of points on five metrics per competition, over all its team seasons in ``profile``.

    Spark merges the sums of each competition's seasons in any order; only
    these, one row per competition, are solved in Python.  beta and r2 are NULL
    where the coefficients are not unique: fewer than six team seasons, a
    constant variable, or a metric that is a linear function of others.
    """
    names = (*METRICS, "points")
    rows = profile.dropna(subset=list(METRICS)).select(
        "competition", *(F.col(c).cast("double") / (1 if c == "possession" else F.col("matches_played")) for c in names)
    ).toDF("competition", *names)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    sums = rows.groupBy("competition").agg(
        F.count("*").alias("n"),
        F.array(*(F.regr_sxy(names[i], names[j]) for i, j in pairs)).alias("products"),
        F.array(*(F.min(c) == F.max(c) for c in names)).alias("constant"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for competition, n, products, constant in batch.itertuples(index=False):
                deviations = np.zeros((len(names), len(names)))
                for (i, j), x in zip(pairs, products, strict=True):
                    deviations[i, j] = deviations[j, i] = x
                found = None if n <= len(METRICS) or any(constant) else standardized_fit(deviations)
                beta, r2 = found or ([None] * len(METRICS), None)
                yield pd.DataFrame({"competition": competition, "metric": METRICS, "beta": beta, "r2": r2, "n": n})

    return sums.mapInPandas(solve, "competition string, metric string, beta double, r2 double, n long")
