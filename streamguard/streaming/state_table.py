"""Table-backed state for jobs whose state updates need joins or window functions unsupported in streaming plans."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from streamguard.sinks.tables import SnapshotTable, empty_table


@dataclass(frozen=True)
class StateSnapshot:
    """The state rows after a batch and their aggregate metrics (`marks`), such as the latest timestamp seen."""

    rows: DataFrame
    marks: Mapping[str, int | None]


class StateTable:
    """A table in a job's checkpoint directory with one version per micro-batch.

    `metrics` are aggregate expressions that return null on empty input. They are observed while a version is
    written, and recomputed from the stored version only after a restart.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, metrics: Mapping[str, Column]
    ) -> None:
        self._table = SnapshotTable(spark, path, schema)
        self._marks = [metric.alias(name) for name, metric in metrics.items()]
        self._initial = StateSnapshot(
            empty_table(spark, schema), dict.fromkeys(metrics)
        )
        self._last_written: dict[int, StateSnapshot] = {}

    def before(self, batch_id: int) -> StateSnapshot:
        """Return the state at the start of the given batch."""
        return self._after(batch_id - 1) if batch_id else self._initial

    def commit(self, state_df: DataFrame, batch_id: int) -> StateSnapshot:
        """Commit the state after a batch. Idempotent: a retried batch keeps the version it already committed."""
        if self._table.version() != batch_id:
            observation = Observation()
            self._table.replace(state_df.observe(observation, *self._marks), batch_id)
            self._last_written = {
                batch_id: StateSnapshot(self._table.read(batch_id), observation.get)
            }
        return self._after(batch_id)

    def newest(self) -> StateSnapshot:
        """Return the latest committed state."""
        version = self._table.version()
        return self._initial if version is None else self._after(version)

    def _after(self, batch_id: int) -> StateSnapshot:
        if batch_id in self._last_written:
            return self._last_written[batch_id]
        state_df = self._table.read(batch_id)
        return StateSnapshot(state_df, state_df.agg(*self._marks).first().asDict())
