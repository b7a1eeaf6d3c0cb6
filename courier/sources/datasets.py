"""Named datasets kept as Spark catalog tables.

A dataset is keyed by its descriptor (a list of strings; a plain name is a
one-element descriptor).  Each is a table of one database, over a Parquet
folder of its own; its descriptor and row count are properties of the table.
Storing a dataset again writes a new folder first and then creates the next
version of the table in one step, with its columns, folder and row count.
Readers take the newest version, so they see either the old or the new
dataset, never a mix.  Older versions are dropped afterwards.

Dropping a table removes its rows if the same run of the program stored them.
Folders that an earlier run wrote are no longer reachable by name, but stay
on disk for whoever looks after the store.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DELETE_DONE = "Delete completed"
DELETE_MISSING = "Delete not completed. Reason: Key did not exist."

_written: set[str] = set()  # folders of datasets that this process stored

INFO_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("field_names", T.ArrayType(T.StringType())),
    T.StructField("row_count", T.LongType()),
    T.StructField("bytes", T.LongType()),
])


class DatasetNotFound(KeyError):
    """Raised when a dataset name has never been stored (or was deleted)."""


def as_descriptor(name: str | Sequence[str]) -> list[str]:
    return [name] if isinstance(name, str) else list(name)


def dataset_key(descriptor: Sequence[str]) -> str:
    """Stable table-safe key of a descriptor (names are case-sensitive)."""
    raw = json.dumps(list(descriptor), ensure_ascii=False)
    return "ds_" + hashlib.sha1(raw.encode("utf-8")).hexdigest()


class DatasetCatalog:
    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def _versions(self, name: str | Sequence[str] | None = None) -> list[str]:
        """Tables of one dataset, or of all, oldest version first."""
        pattern = "ds_*_v*" if name is None else f"{dataset_key(as_descriptor(name))}_v*"
        return sorted(r["tableName"] for r in self.spark.sql(f"SHOW TABLES IN `{self.database}` LIKE '{pattern}'").collect()
                      if not r["isTemporary"])

    def _current(self, name: str | Sequence[str]) -> str:
        versions = self._versions(name)
        if not versions:
            raise DatasetNotFound(f"dataset {as_descriptor(name)!r} not found")
        return versions[-1]

    def _props(self, table: str) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES `{self.database}`.`{table}`").collect()}

    def _drop(self, table: str) -> None:
        folder = self._props(table).get("courier.folder")
        self.spark.sql(f"DROP TABLE `{self.database}`.`{table}`")
        if folder in _written:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            _written.remove(folder)

    def exists(self, name) -> bool:
        return bool(self._versions(name))

    def put(self, name, df: DataFrame) -> dict:
        """Store ``df`` under ``name``, replacing an earlier dataset with its schema and row count."""
        descriptor = as_descriptor(name)
        key = dataset_key(descriptor)
        folder = f"{self.root}/{key}/{uuid.uuid4().hex}"
        _written.add(folder)
        df.write.parquet(folder)
        rows = self.spark.read.parquet(folder).count()
        older = self._versions(descriptor)
        number = int(older[-1].rpartition("_v")[2]) + 1 if older else 0
        props = {"courier.descriptor": json.dumps(descriptor, ensure_ascii=False), "courier.row_count": str(rows),
                 "courier.folder": folder}
        self.spark.sql(f"CREATE TABLE `{self.database}`.`{key}_v{number:09}` USING parquet TBLPROPERTIES ("
                       + ", ".join(f"'{k}'='{_escape(v)}'" for k, v in props.items()) + f") LOCATION '{_escape(folder)}'")
        for table in older:
            self._drop(table)
        return {"name": descriptor[0] if len(descriptor) == 1 else descriptor,
                "row_count": rows, "column_count": len(df.columns)}

    def get(self, name) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{self._current(name)}`")

    def _info_row(self, table: str) -> tuple:
        props = self._props(table)
        descriptor = json.loads(props["courier.descriptor"])
        return ("/".join(descriptor), descriptor[0], self.spark.table(f"`{self.database}`.`{table}`").columns,
                int(props["courier.row_count"]), -1)

    def info(self, name) -> DataFrame:
        return self.spark.createDataFrame([self._info_row(self._current(name))], INFO_SCHEMA)

    def list(self) -> DataFrame:
        """One info row per stored dataset; other tables and views are skipped."""
        newest = {table.rpartition("_v")[0]: table for table in self._versions()}
        return self.spark.createDataFrame([self._info_row(table) for table in newest.values()], INFO_SCHEMA)

    def delete(self, name) -> tuple:
        """(name, deleted, message); the dataset's table is dropped."""
        descriptor = as_descriptor(name)
        versions = self._versions(descriptor)
        for table in versions:
            self._drop(table)
        return "/".join(descriptor), bool(versions), DELETE_DONE if versions else DELETE_MISSING


def _escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
