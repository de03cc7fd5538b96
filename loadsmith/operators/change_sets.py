"""A versioned table whose versions share rows: each stores only what its batch brought.

A batch replaces all rows of the keys that it holds, so its own rows already say what they replace,
and a version is read as the newest rows of each key.  Once the batches since the last whole copy
hold as many rows as that copy, a new whole copy is written: no read ever merges more changes than
the table has rows, and on average each row is stored at most three times.

Rows with a null key are never replaced.  Versions are listed in a log next to the rows; folders that
a stopped run left without logging them are never read.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.config import unique_suffix
from loadsmith.operators.tables import small_frame

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("whole", T.BooleanType()),        # all rows after the batch, not only those that it brought
    T.StructField("path", T.StringType()),          # null: the batch brought no rows
    T.StructField("n_rows", T.LongType()),
])


@dataclass(frozen=True)
class SharedVersions:
    """The versions of one table, kept under `root`; `schema` has the table's columns, `key` names one."""

    spark: SparkSession
    root: str
    schema: T.StructType
    key: str

    def log(self) -> list:
        """What has been stored, in the order of batches."""
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log").collect()
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return sorted(rows, key=lambda row: (row["batch_id"], row["whole"]))

    def query(self, batch_id: int, log: list | None = None) -> str:
        """SQL that reads the table as it stood after a batch."""
        stored = [row for row in (self.log() if log is None else log) if row["batch_id"] <= batch_id]
        if not any(row["batch_id"] == batch_id for row in stored):
            raise ValueError(f"batch {batch_id} was never applied under {self.root}")
        start = max((i for i, row in enumerate(stored) if row["whole"]), default=0)
        base, *changes = [row for row in stored[start:] if row["path"]] or [None]
        columns = ", ".join(f"`{c}`" for c in self.schema.names)
        if base is None:
            return "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schema) + " WHERE false"
        whole = f"SELECT {columns} FROM parquet.`{base['path']}`"
        if not changes:
            return whole
        brought = " UNION ALL ".join(f"SELECT {columns}, {row['batch_id']}L AS _batch FROM parquet.`{row['path']}`" for row in changes)
        key = f"`{self.key}`"
        # Rows without a key skip the joins, where they would all meet in one task.
        return f"""WITH base AS ({whole}), brought AS ({brought}),
newest AS (SELECT {key} AS _key, max(_batch) AS _newest FROM brought WHERE {key} IS NOT NULL GROUP BY {key})
SELECT {columns} FROM base LEFT ANTI JOIN newest ON {key} = _key WHERE {key} IS NOT NULL
UNION ALL SELECT {columns} FROM brought JOIN newest ON {key} = _key AND _batch = _newest
UNION ALL SELECT {columns} FROM base WHERE {key} IS NULL
UNION ALL SELECT {columns} FROM brought WHERE {key} IS NULL"""

    def read(self, batch_id: int) -> DataFrame:
        """The table as it stood after a batch."""
        return self.spark.sql(self.query(batch_id))

    def apply(self, rows: DataFrame, batches: Iterable[int]) -> list[int]:
        """Store the rows of each batch (column batch_id) as a version of its own; returns the batches applied.

        Batches up to the last one applied are skipped, so a repeated run changes nothing.  All rows
        are written in one job, however many batches have piled up.
        """
        log = self.log()
        new = sorted(b for b in set(batches) if not log or b > log[-1]["batch_id"])
        if not new:
            return []
        folder = f"{self.root}/changes_{unique_suffix()}"
        (rows.where(F.col("batch_id").isin(new)).select("batch_id", *self.schema.names).hint("rebalance", "batch_id")
         .write.partitionBy("batch_id").parquet(folder))
        counts = dict(self.spark.read.schema(T.StructType([*self.schema, T.StructField("batch_id", T.LongType())]))
                      .parquet(folder).groupBy("batch_id").count().collect())
        added = []
        for batch in new:
            n = counts.get(batch, 0)
            added.append(T.Row(batch_id=batch, whole=False, path=f"{folder}/batch_id={batch}" if n else None, n_rows=n))
            if n and self._changes_outweigh_copy(log + added):
                path = f"{self.root}/whole_{unique_suffix()}"
                self.spark.sql(self.query(batch, log + added)).write.parquet(path)
                added.append(T.Row(batch_id=batch, whole=True, path=path, n_rows=self.spark.read.parquet(path).count()))
        small_frame(self.spark, [tuple(row) for row in added], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        return new

    @staticmethod
    def _changes_outweigh_copy(log: list) -> bool:
        """Whether the changes since the last whole copy (or the first rows stored) have as many rows as it has."""
        start = max((i for i, row in enumerate(log) if row["whole"]), default=0)
        base, *changes = [row["n_rows"] for row in log[start:] if row["path"]]
        return bool(changes) and sum(changes) >= base

    def show_latest(self, name: str) -> DataFrame:
        """Let the catalog's `name` read the table as it stands after the last batch."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {self.query(self.log()[-1]['batch_id'])}")
        return self.spark.table(name)
