"""A persistent catalog of versioned tables, with SQL access to any version."""

import re

from pyspark.sql import DataFrame, SparkSession

from tablework.sources.storage import Folder
from tablework.versioned.table import VersionedTable
from tablework.workspace import get_shared_root

# In SQL, a bare table name refers to the latest version, and a suffix such as _v3 selects that version.
_TABLE_REFERENCE_PATTERN = re.compile(r"\b([a-z]\w*?)(?:_v(\d+))?\b", re.ASCII)


class TableNames:
    """A case-insensitive table catalog stored in a directory, by default in the cluster's shared workspace.

    Each entry stores only the table's path, so it reflects later commits from any session.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._spark = spark
        self._folder = Folder(
            spark, path or f"{get_shared_root(spark)}/tablework/names"
        )

    def register(self, name: str, table: VersionedTable) -> None:
        """Register a table under `name`, replacing any existing entry."""
        self._folder.write_text(_validate_name(name), table.path)

    def drop(self, name: str) -> None:
        """Unregister a name without modifying the table."""
        self._folder.write_text(_validate_name(name), "")

    def open(self, name: str) -> VersionedTable:
        if not (path := self._path_of(_validate_name(name))):
            raise LookupError(f"no table is called {name} in {self._folder.path}")
        return VersionedTable(self._spark, path)

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL, resolving a name like `orders` to the table's latest version and `orders_v3` to version 3."""
        for name, version in set(_TABLE_REFERENCE_PATTERN.findall(statement.lower())):
            if self._path_of(name):
                df = self.open(name).read(int(version) if version else None)
                df.createOrReplaceTempView(f"{name}_v{version}" if version else name)
        return self._spark.sql(statement)

    def _path_of(self, name: str) -> str:
        return self._folder.read_text(name) if self._folder.exists(name) else ""


def _validate_name(name: str) -> str:
    if _TABLE_REFERENCE_PATTERN.findall(name.lower()) != [(name.lower(), "")]:
        raise ValueError(
            f"a name is a letter and then letters, digits or _, and does not end like _v3; got {name!r}"
        )
    return name.lower()
