"""Least squares over any number of rows, from sums of products."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearwise.functions.expressions import col
from yearwise.operators.series import finite

#: Smallest eigenvalue of the scaled products at which columns count as independent.
INDEPENDENT = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """Coefficients and their standard errors, or None where the rows don't determine them."""

    rows: int
    coefficients: np.ndarray | None
    errors: np.ndarray | None


def fit_linear(df: DataFrame, target: str, columns: Sequence[str]) -> LinearFit:
    """The coefficients that minimise the squared distance of ``target`` from Σ coefficient × column.

    There is no constant term.  Rows with a null, NaN or infinite value in any of
    these columns are left out.  One pass adds up all products of two columns;
    a second adds up the residuals, which gives their variance without loss and
    corrects the coefficients.  Both send one row to the driver.
    """
    k = len(columns)
    rows = df.select(*[finite(col(c)).alias(f"c{i}") for i, c in enumerate([*columns, target])]).dropna()
    products = [(i, j) for i in range(k) for j in range(i, k + 1)]
    sums = rows.agg(F.count(F.lit(1)), *[F.sum(F.col(f"c{i}") * F.col(f"c{j}")) for i, j in products]).first()
    n, gram, right = sums[0], np.zeros((k, k)), np.zeros(k)
    if n < k:
        return LinearFit(n, None, None)
    for (i, j), total in zip(products, sums[1:], strict=True):
        if j == k:
            right[i] = total
        else:
            gram[i, j] = gram[j, i] = total
    size = np.sqrt(np.diag(gram))
    if not size.all() or np.linalg.eigvalsh(gram / np.outer(size, size))[0] < INDEPENDENT:
        return LinearFit(n, None, None)
    inverse = np.linalg.inv(gram / np.outer(size, size)) / np.outer(size, size)
    found = inverse @ right
    residual = F.col(f"c{k}")
    for i, value in enumerate(found.tolist()):
        residual = residual - F.col(f"c{i}") * F.lit(value)
    left = rows.withColumn("r", residual).agg(
        F.sum(F.col("r") * F.col("r")), *[F.sum(F.col("r") * F.col(f"c{i}")) for i in range(k)]).first()
    step = inverse @ np.array(left[1:])
    squares = max(0.0, left[0] - step @ np.array(left[1:]))
    errors = np.sqrt(squares / (n - k) * np.diag(inverse)) if n > k else None
    return LinearFit(n, found + step, errors)
