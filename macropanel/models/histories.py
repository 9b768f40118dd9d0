"""Apply a NumPy model to each entity's monthly time series."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.schemas import ENTITY

Model = Callable[..., Sequence[np.ndarray]]

_CELLS_PER_BLOCK = 100_000


def fit_per_entity(
    monthly_df: DataFrame,
    model: Model,
    input_cols: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Fit ``model`` on a table with one row per entity and ``date``, adding ``output_cols`` as doubles.

    ``model(lengths, *input_arrays)`` takes and returns arrays of shape (months, entities), so that
    recursions over time are vectorized across entities. Column ``e`` holds ``lengths[e]`` months and
    is padded with NaN. NaN also represents null in both the inputs and the outputs.
    """
    fields_ddl = ", ".join(f"{name}: double" for name in output_cols)

    @F.arrow_udf(f"array<struct<{fields_ddl}>>")
    def fit(histories: pa.Array) -> pa.Array:
        lengths = histories.value_lengths().to_numpy()
        flattened = histories.flatten()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        inputs = [
            flattened.field(name).to_numpy(zero_copy_only=False) for name in input_cols
        ]
        fitted = np.empty((len(output_cols), len(flattened)))
        for batch in _batch_by_length(lengths):
            time_steps = np.arange(lengths[batch].max())[:, None]
            is_valid = time_steps < lengths[batch]
            indices = np.where(is_valid, offsets[batch] + time_steps, 0)
            results = model(
                lengths[batch],
                *(np.where(is_valid, column[indices], np.nan) for column in inputs),
            )
            fitted[:, indices[is_valid]] = [
                np.broadcast_to(result, is_valid.shape)[is_valid] for result in results
            ]
        columns = [pa.array(column, from_pandas=True) for column in fitted]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, list(output_cols))
        )

    history = F.sort_array(F.collect_list(F.struct("date", *input_cols)))
    return (
        monthly_df.groupBy(*ENTITY)
        .agg(history.alias("given"))
        .withColumn("fitted", fit("given"))
        .select(*ENTITY, F.inline(F.arrays_zip("given", "fitted")))
        .select(*ENTITY, "given.*", "fitted.*")
    )


def _batch_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield size-bounded batches of history indices, bucketed by length so padding is at most half a batch."""
    padded_lengths = 2 ** np.ceil(np.log2(lengths)).astype(int)
    for length in np.unique(padded_lengths):
        indices, batch_size = np.flatnonzero(padded_lengths == length), max(
            _CELLS_PER_BLOCK // length, 1
        )
        yield from (
            indices[start : start + batch_size]
            for start in range(0, len(indices), batch_size)
        )
