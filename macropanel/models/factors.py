"""Principal component analysis (PCA) of rates and inflation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.filters import filter_valid

VARIABLES = ("dgs10", "fedfunds", "mortgage30us", "mmnrnj", "inflation_yoy")

_LOADINGS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "variable": pa.string(),
        "loading": pa.float64(),
        "variance_share": pa.float64(),
    }
)


def principal_components(
    metrics: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return the principal component loadings of the pooled correlation matrix, by descending explained variance.

    The matrix is computed from a single aggregation over all months. Each component's sign is chosen so that
    its largest-magnitude loading is positive. The result is empty if no month has all variables, or if any
    variable is constant.
    """
    upper_idx = np.triu_indices(len(variables))
    moments = (
        filter_valid(metrics, not_null=variables)
        .agg(
            F.array(
                *(F.covar_pop(variables[i], variables[j]) for i, j in zip(*upper_idx))
            ).alias("pairs"),
            F.array(*(F.max(name) > F.min(name) for name in variables)).alias("varies"),
        )
        .first()
    )
    rows = []
    if all(moments.varies):
        covariance = np.zeros((len(variables), len(variables)))
        covariance[upper_idx] = moments.pairs
        stddevs = np.sqrt(covariance.diagonal())
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs), UPLO="U"
        )
        for component, (eigenvalue, eigenvector) in enumerate(
            zip(eigenvalues[::-1], eigenvectors.T[::-1]), start=1
        ):
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            rows += [
                (component, *entry, eigenvalue / len(variables))
                for entry in zip(variables, loadings)
            ]
    records = [dict(zip(_LOADINGS_SCHEMA.names, row)) for row in rows]
    return metrics.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, _LOADINGS_SCHEMA)
    )
