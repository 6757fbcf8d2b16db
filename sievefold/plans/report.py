"""The result type returned by jobs."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from sievefold.models.base import Model
from sievefold.models.softmax import SoftmaxModel
from sievefold.session import run_concurrently
from sievefold.sources.tables import write_csv


@dataclass(frozen=True)
class Report:
    """A job's main `result`, its named output `tables`, and an optional fitted `model`."""

    result: DataFrame
    tables: Mapping[str, DataFrame]
    model: Model | SoftmaxModel | None = None

    def write(self, folder: str) -> Self:
        """Write each table to `<folder>/<name>` as CSV with a header row, overwriting existing output."""
        write_tasks = [
            partial(write_csv, df, f"{folder}/{name}")
            for name, df in self.tables.items()
        ]
        run_concurrently(self.result.sparkSession, write_tasks)
        return self
