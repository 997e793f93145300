"""A Delta Lake alternative to an append table. Requires the ``delta-spark`` package."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.keyed import filter_new_keys
from riskloom.sources.folder import Folder
from riskloom.sources.tables import STREAM_LOADS

_SCHEME = "delta:"


@dataclass(frozen=True)
class DeltaTable:
    path: str
    partition_columns: tuple[str, ...] = ()

    @classmethod
    def from_url(cls, url: str, *partition_columns: str) -> "DeltaTable | None":
        """Parse a ``delta:<path>`` URL, or return None for any other scheme."""
        if not url.startswith(_SCHEME):
            return None
        return cls(url.removeprefix(_SCHEME), partition_columns)

    def append(self, df: DataFrame, load_id: str) -> None:
        df.write.save(
            self.path,
            "delta",
            "append",
            list(self.partition_columns),
            **build_write_options(load_id)
        )

    def append_absent(self, df: DataFrame, key: str, load_prefix: str = "") -> None:
        """Append rows whose key is not yet in the table. Calls must not run concurrently."""
        if Folder(df.sparkSession, self.path).exists() and key in self.read().columns:
            df = filter_new_keys(df, self.read(), key)
        self.append(df, load_prefix + uuid.uuid4().hex)

    def read(self) -> DataFrame:
        return SparkSession.active().read.load(self.path, "delta")


def build_write_options(load_id: str) -> dict[str, str]:
    """Return Delta options for schema evolution and idempotent writes of a load or micro-batch."""
    is_micro_batch = load_id.startswith(STREAM_LOADS)
    app_id, version = load_id.rsplit("-", 1) if is_micro_batch else (load_id, "0")
    return {"mergeSchema": "true", "txnAppId": app_id, "txnVersion": str(int(version))}
