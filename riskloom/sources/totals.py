"""A table of running totals by key that streams can update without reading or rewriting it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from riskloom.operators.keyed import conform_to_schema
from riskloom.sources.folder import Folder
from riskloom.sources.tables import AppendTable


class TotalsTable:
    """Stores increments and aggregates them by key on read: sum for numerics, max for timestamps.

    The first column of ``schema`` is the key, and ``add_derived_columns`` is applied to the totals.
    Each stream writes to its own run directory and only the latest run is read, so a stream with a
    new checkpoint directory rebuilds the table from scratch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        add_derived_columns: Callable[[DataFrame], DataFrame],
        file_format: str = "parquet",
    ):
        self.folder = Folder(spark, path)
        self.schema = schema
        self.key = schema.names[0]
        self._finish = add_derived_columns
        self._no_run = AppendTable(
            spark, self.folder.uri("run=0"), schema, None, file_format
        )

    def add(self, increments_df: DataFrame, stream_id: str, load_id: str) -> None:
        """Append one micro-batch's increments, unless they are already committed."""
        runs = self.folder.names()
        next_run_number = int(runs[-1].removeprefix("run=")[:10]) + 1 if runs else 1
        stream_runs = (run for run in runs if run.endswith(stream_id))
        run = next(stream_runs, f"run={next_run_number:010d}-{stream_id}")
        self._no_run.at(self.folder.uri(run)).append(
            self._merged(increments_df), load_id
        )

    def read(self) -> DataFrame:
        return self._finish(self._merged(self._increments().read()))

    def fold(self) -> int:
        """Compact the increments into totals and return the number of loads compacted."""
        increments_table = self._increments()
        if len(folders := increments_table.folders()) < 2:
            return 0
        increments_table.rewrite(
            folders, self._merged(increments_table.read(folders=folders))
        )
        return len(folders)

    def folders(self) -> list[str]:
        return self._increments().folders()

    def obsolete_folders(self) -> list[str]:
        """Return the directories of previous runs and of increments replaced by compaction."""
        previous_runs = map(self.folder.uri, self.folder.names()[:-1])
        return [*previous_runs, *self._increments().obsolete_folders()]

    def _increments(self) -> AppendTable:
        runs = self.folder.names()
        return self._no_run.at(self.folder.uri(runs[-1])) if runs else self._no_run

    def _merged(self, increments_df: DataFrame) -> DataFrame:
        is_numeric = {
            field.name: isinstance(field.dataType, NumericType) for field in self.schema
        }
        value_cols = self.schema.names[1:]
        agg_exprs = (
            (F.sum(name) if is_numeric[name] else F.max(name)).alias(name)
            for name in value_cols
        )
        return conform_to_schema(
            increments_df.groupBy(self.key).agg(*agg_exprs), self.schema
        )
