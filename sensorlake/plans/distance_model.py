"""Predict measured distance from phone motion, and test it on devices the model never saw.

The model is a linear regression.  Its normal equations are sums over rows, so
one pass adds them up per device.  The sums of all devices minus a device's own
then give the model trained on every other device, without another pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AXES = ("x", "y", "z")
#: One weight each; a missing axis counts as 0 and has a weight of its own.
WEIGHTS = ("intercept", *AXES, *(f"no_{a}" for a in AXES))
LARGEST = 1e100  # beyond this, squares leave the range of a double


def _inputs() -> list[Column]:
    known = {a: F.abs(F.col(a)) <= LARGEST for a in AXES}  # false for NaN, NULL for NULL
    return [F.lit(1.0), *(F.when(known[a], F.col(a)).otherwise(0.0) for a in AXES),
            *(F.when(known[a], 0.0).otherwise(1.0) for a in AXES)]


def regression_sums(features: DataFrame) -> DataFrame:
    """(serialNumber, ``n_rows``, ``sums``) per device; rows without distance count in ``n_rows`` only.

    ``sums`` holds the products of all pairs of inputs and then those of the
    inputs with the distance.
    """
    inputs, y = _inputs(), F.col("distanceFromObject").cast("double")
    products = [a * b for a in inputs for b in inputs] + [a * y for a in inputs]
    return features.groupBy("serialNumber").agg(F.count(F.lit(1)).alias("n_rows"), F.array(*(
        F.coalesce(F.sum(F.when(y.isNotNull(), p)), F.lit(0.0)) for p in products)).alias("sums"))


def solve(sums: np.ndarray) -> np.ndarray | None:
    """The weights of the model for these sums; None without any distance."""
    n = len(WEIGHTS)
    left, right = sums[:n * n].reshape(n, n), sums[n * n:]
    if left[0, 0] < 0.5:
        return None
    scale = np.sqrt(np.maximum(np.diag(left), 1e-300))
    weights = np.linalg.lstsq(left / np.outer(scale, scale), right / scale, rcond=1e-11)[0] / scale
    return weights


def model_for_new_devices(sums: DataFrame) -> DataFrame:
    """The model trained on all devices, as one row with a column per weight; empty without any distance."""
    weights = solve(total_sums(sums))
    rows = [] if weights is None else [tuple(map(float, weights))]
    return sums.sparkSession.createDataFrame(rows, ", ".join(f"{w} double" for w in WEIGHTS))


def total_sums(sums: DataFrame) -> np.ndarray:
    size = len(WEIGHTS) * (len(WEIGHTS) + 1)
    row = sums.agg(*(F.coalesce(F.sum(F.get("sums", F.lit(i))), F.lit(0.0)) for i in range(size))).first()
    return np.array(row, float)


def predicted(weights: Column) -> Column:
    """The distance that ``weights`` predict for a row's axes."""
    out = F.lit(0.0)
    for i, value in enumerate(_inputs()):
        out = out + F.get(weights, F.lit(i)) * value
    return out


def errors_on_new_devices(features: DataFrame, sums: DataFrame) -> DataFrame:
    """Per device, the mean absolute error of a model trained on all other devices, and that of their mean distance."""
    total = total_sums(sums)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [total - np.array(s) for s in batch.column(2).to_pylist()]
            weights = [None if (w := solve(s)) is None else w.tolist() for s in rest]
            mean = [None if w is None else s[-len(WEIGHTS)] / s[0] for s, w in zip(rest, weights)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(weights, pa.list_(pa.float64())), pa.array(mean, pa.float64())],
                ["serialNumber", "n_rows", "weights", "mean"])

    models = sums.mapInArrow(others, "serialNumber string, n_rows long, weights array<double>, mean double")
    y = F.col("distanceFromObject")
    errors = features.join(models, "serialNumber").groupBy("serialNumber").agg(
        F.first("n_rows").alias("n_rows"), F.avg(F.abs(predicted(F.col("weights")) - y)).alias("model_error"),
        F.avg(F.abs(F.col("mean") - y)).alias("baseline_error"))
    return errors.select("serialNumber", "n_rows", "model_error", "baseline_error")
