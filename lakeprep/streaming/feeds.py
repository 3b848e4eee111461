"""Change feeds that let scheduled jobs inspect a table's new rows before consuming them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakeprep.tables.stored import StoredTable


class ChangeFeed:
    """Tracks the rows appended to a table since the named feed was created or last consumed.

    A feed is just an offset stored alongside the table, so a table can have any number of feeds.
    """

    def __init__(self, table: StoredTable, name: str):
        if not name.isidentifier():
            raise ValueError(f"not a feed name: {name!r}")
        self.table, self.name = table, name
        self._bookmark = StoredTable(table.spark, f"{table.location}/_feeds/{name}")

    def create(self, if_exists: str = "fail") -> ChangeFeed:
        """Create a feed with no pending rows. ``if_exists``: ``fail``, ``keep`` or ``replace``."""
        self._move_to(self.table.version(), if_exists)
        return self

    def pending(self) -> DataFrame:
        """Return the unconsumed rows without advancing the offset."""
        return self.table.read_added(self._position(), self.table.version())

    def has_data(self) -> bool:
        return not self.pending().isEmpty()

    def consume(self, consumer: Callable[[DataFrame], object]) -> bool:
        """Pass the pending rows to ``consumer`` and advance the offset.

        Returns False if there were no pending rows. If the consumer fails, the rows stay pending.
        """
        return self._consume(lambda df, _: consumer(df))

    def consume_into(
        self, target: StoredTable, apply: Callable[[DataFrame, StoredTable], object]
    ) -> bool:
        """Consume rows exactly once with ``apply(df, target)``, which must make a single commit.

        The new offset is stored in that commit, so a crash right after it causes no reprocessing.
        """
        offset_key = f"feed.{self._bookmark.location}"
        committed_version = target.state().properties.get(offset_key, 0)
        if committed_version > self._position():
            self._move_to(committed_version)
        return self._consume(
            lambda df, version: apply(df, target.marked({offset_key: version}))
        )

    def _consume(self, consumer: Callable[[DataFrame, int], object]) -> bool:
        end_version = self.table.version()
        pending_df = self.table.read_added(self._position(), end_version)
        if pending_df.isEmpty():
            return False
        consumer(pending_df, end_version)
        self._move_to(end_version)
        return True

    def _position(self) -> int:
        return self._bookmark.state().properties["position"]

    def _move_to(self, version: int, if_exists: str = "replace") -> None:
        self._bookmark.create(
            StructType(), properties={"position": version}, if_exists=if_exists
        )
