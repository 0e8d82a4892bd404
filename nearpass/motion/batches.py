"""Adapter for motion models written in Python, such as wrappers around an orbit library."""

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from nearpass.motion.grid import MotionModel, TimeGrid
from nearpass.schemas import STATE_VALUES, STATES


def batch_model(
    evaluate: Callable[[pd.DataFrame], np.ndarray], max_failed_objects: int = 16
) -> MotionModel:
    """Wrap a vectorised function as a motion model that runs on the executors over Arrow batches.

    ``evaluate`` receives a pandas DataFrame with the catalog columns, the decoded elements and ``state_time``
    (times in UTC). It returns an array with one row per input row and the six state values as columns. If it
    raises, the batch is bisected to isolate the failing rows, and only their states are dropped, with a warning.
    The job fails if a task sees errors for ``max_failed_objects`` objects before any call has succeeded.
    """
    passthrough_columns = [name for name in STATES.names if name not in STATE_VALUES]

    def propagate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        failures: dict[int, Exception] = {}
        has_succeeded = False

        def evaluate_with_bisection(pdf: pd.DataFrame) -> np.ndarray:
            nonlocal has_succeeded
            try:
                values = np.asarray(evaluate(pdf), dtype=np.float64)
                has_succeeded = True
                return values
            except Exception as error:
                if len(pdf) == 1:
                    failures.setdefault(pdf["satnum"].iloc[0], error)
                    if len(failures) >= max_failed_objects and not has_succeeded:
                        raise RuntimeError(
                            f"the model failed for every state of {len(failures)} objects"
                        ) from error
                    return np.full((1, len(STATE_VALUES)), np.nan)
            return np.vstack(
                [
                    evaluate_with_bisection(pdf.iloc[: len(pdf) // 2]),
                    evaluate_with_bisection(pdf.iloc[len(pdf) // 2 :]),
                ]
            )

        for batch in filter(len, batches):
            pdf = batch.to_pandas()
            values = evaluate_with_bisection(
                pdf.assign(
                    **{
                        name: pdf[name].dt.tz_convert("UTC")
                        for name in ("epoch", "state_time")
                    }
                )
            )
            if values.shape != (len(batch), len(STATE_VALUES)):
                raise ValueError(
                    f"the model gave an array of shape {values.shape} for {len(batch)} states"
                )
            yield pa.RecordBatch.from_arrays(
                [*batch.select(passthrough_columns).columns, *values.T],
                [*passthrough_columns, *STATE_VALUES],
            )
        for satnum, error in failures.items():
            logging.getLogger(__name__).warning(
                "dropped states of object %s: %r", satnum, error
            )

    def model(elements: DataFrame, grid: TimeGrid) -> DataFrame:
        return grid.expand(elements).mapInArrow(propagate_batches, STATES)

    return model
