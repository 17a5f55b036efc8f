"""Tables with one row per key, updated by upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from skyledger.operators.relational import last_per_key, upsert_by_key, upsert_few
from skyledger.schemas import INT, build_schema
from skyledger.sources.tables import Table, TableVersion

_VERSION, _DELETED = "_version", "_deleted"


class KeyedTable:
    """A merge-on-read table stored as a base snapshot plus up to ``pending_limit`` deltas.

    A merge appends a delta, or compacts the table into a new snapshot if that would exceed the
    limit. Use a high limit for streams whose batches are small relative to the table, and the
    default of 0 for batch jobs that update most keys. Files are sorted by ``sort_by`` to enable
    data skipping on those columns. With ``few_changes``, only potentially affected rows are
    shuffled, which helps when the table is much larger than the changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        pending_limit: int = 0,
        sort_by: Sequence[str] = (),
        few_changes: bool = False,
    ) -> None:
        self.schema = schema
        self.keys = list(keys)
        self.pending_limit = pending_limit
        self.sort_by = list(sort_by)
        self._upsert = upsert_few if few_changes else upsert_by_key
        storage_schema = build_schema(
            schema, **{_VERSION: INT, _DELETED: BooleanType()}
        )
        self.files = Table(spark, location, storage_schema)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.files.exists()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._resolve(self.files.versions()).select(*self.schema.names)

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically apply full-row ``upserts`` and delete the keys in ``deletes``.

        Keys must be unique across both inputs. Replaying a committed ``batch_id`` is a no-op.
        """
        versions = self.files.versions()
        changes = upserts.select(*self.schema.names, F.lit(False).alias(_DELETED))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, F.lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn(
            _VERSION, F.lit(versions[-1].number + 1 if versions else 1)
        )
        if 0 < len(versions) <= self.pending_limit:
            self.files.append(self._sorted(changes), batch_id)
        else:
            merged = self._apply(self._resolve(versions), changes)
            self.files.replace(self._sorted(merged), batch_id)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.sort_by) if self.sort_by else df

    def _resolve(self, versions: list[TableVersion]) -> DataFrame:
        snapshot = self.files.read(versions[:1])
        if len(versions) < 2:
            return snapshot
        changes = self.files.read(versions[1:])
        if len(versions) > 2:
            changes = last_per_key(changes, self.keys, [_VERSION])
        return self._apply(snapshot, changes)

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return self._upsert(snapshot, changes, self.keys).filter(~F.col(_DELETED))
