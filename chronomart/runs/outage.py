"""Fault injection for simulating job failures."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from chronomart.model import SourceTable
from chronomart.sources.dataset import Dataset


class SimulatedOutageError(Exception):
    """Raised when a job reads a table that is unavailable during a simulated outage."""


class _FaultInjector(Dataset):
    def __init__(self, dataset: Dataset, down: SourceTable):
        super().__init__(dataset.spark, dataset.folder)
        self._down = down

    def source(self, table: SourceTable) -> DataFrame:
        return super().source(self._reachable(table))

    def staged(self, table: SourceTable) -> DataFrame:
        return super().staged(self._reachable(table))

    def _reachable(self, table: SourceTable) -> SourceTable:
        if table is self._down:
            raise SimulatedOutageError(f"{table.name} cannot be read")
        return table


@contextmanager
def outage(dataset: Dataset, down: SourceTable) -> Iterator[Dataset]:
    """Yield a dataset in which reading the `down` table raises `SimulatedOutageError`.

    The job in the `with` block must propagate that error, which is then suppressed. Raises
    `RuntimeError` if the block completes without failing.
    """
    try:
        yield _FaultInjector(dataset, down)
    except SimulatedOutageError:
        return
    raise RuntimeError(f"the job finished although {down.name} could not be read")
