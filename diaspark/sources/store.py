"""The store of an experiment: cleaned tables and the results made from them.

Everything stored is a *part*: a Parquet folder that belongs to a name and to the state of the
files it was made from. A part is written to a folder of its own and then entered in a log, so one
that a stopped job left half written is never read, and one whose inputs haven't changed is never
made again. A corrected delivery makes new parts; nothing is mended in place.

Readers see *publications*: lists of parts that took effect together by writing one small file.
Until then they read the previous ones. One job at a time may write. Parts of earlier publications
stay on disk until their folders are deleted."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diaspark.functions.broadcast import in_slices, per_run
from diaspark.session import fingerprint, path_exists
from diaspark.sources.schemas import LIBRARY_TABLES, RUN_TABLE_KEYS, RUN_TABLES, SCHEMAS
from diaspark.sources.tables import Tables, nan_as_null, read_raw, table_path


class SchemaMismatchError(ValueError):
    pass


def check_declared_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail when a stored column has another type than declared (nothing is inferred)."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for f in SCHEMAS[name].fields:
        if f.name not in found:
            raise SchemaMismatchError(f"{name}: column {f.name} is missing")
        if found[f.name] != f.dataType:
            raise SchemaMismatchError(f"{name}: column {f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}")


PART = "name string, state string, path string, columns string"
PUBLICATION = "version int, name string, path string"


class Store:
    """Parts and publications below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _entries(self, log: str, schema: str) -> list[Row]:
        path = f"{self.folder}/{log}"
        return self.spark.read.schema(schema).parquet(path).collect() if path_exists(self.spark, path) else []

    def _enter(self, log: str, schema: str, rows: list[tuple]) -> None:
        """All rows go into one file, which appears at once."""
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{self.folder}/{log}")

    def _read(self, part: Row) -> DataFrame:
        """With the declared columns, as a part without rows has no file that tells them."""
        columns = T.StructType.fromJson(json.loads(part.columns))
        return self.spark.read.schema(columns).parquet(part.path).select(*columns.names)

    def part(self, name: str, state: str, make: Callable[[], DataFrame], partition_by: tuple[str, ...] = ()) -> DataFrame:
        """The part of this name and state, made only if the store lacks it. Each task writes a file to
        every folder of ``partition_by`` that it has rows for, so a folder's rows should be in few tasks."""
        for part in self._entries("parts", PART):
            if (part.name, part.state) == (name, state):
                return self._read(part)
        rows = make()
        part = Row(name=name, state=state, path=f"{self.folder}/data/{name}/{uuid.uuid4().hex}", columns=rows.schema.json())
        rows.write.partitionBy(*partition_by).parquet(part.path)
        self._enter("parts", PART, [tuple(part)])
        return self._read(part)

    def published(self) -> dict[str, str]:
        """Names and paths of what is in effect."""
        rows = self._entries("publications", PUBLICATION)
        last = max((r.version for r in rows), default=0)
        return {r.name: r.path for r in rows if r.version == last}

    def publish(self, state: str, names: list[str]) -> None:
        """Let the parts of these names and this state take effect together."""
        paths = {r.name: r.path for r in self._entries("parts", PART) if r.state == state and r.name in names}
        if paths != self.published():
            version = 1 + max((r.version for r in self._entries("publications", PUBLICATION)), default=0)
            self._enter("publications", PUBLICATION, [(version, *entry) for entry in paths.items()])

    def read(self, name: str) -> DataFrame:
        """A published result."""
        path = self.published()[name]
        return next(self._read(part) for part in self._entries("parts", PART) if part.path == path)


class StoredTables(Tables):
    """Tables of a store. They are clean, so reading them needs no shuffle for repeated rows."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame], set_aside: dict[str, DataFrame], state: str):
        super().__init__(spark, "")
        self._cache, self.set_aside, self.state = frames, set_aside, state

    def raw(self, name: str) -> DataFrame:
        return self[name]


def store_tables(store: Store, src_dir: str) -> StoredTables:
    """Store all delivered tables, cleaned: declared types, NaN as null, repeated rows once. Rows of
    runs that ``run_files`` doesn't list are set aside. Only tables whose files have changed, or all
    tables of runs if ``run_files`` has, are read again."""
    spark = store.spark
    for name in SCHEMAS:
        check_declared_schema(spark, table_path(src_dir, name), name)
    states = {name: fingerprint(spark, table_path(src_dir, name)) for name in SCHEMAS}
    delivered = lambda name: nan_as_null(read_raw(spark, src_dir, name))
    frames, set_aside = {}, {}
    for name in ["run_files", *LIBRARY_TABLES]:
        frames[name] = store.part(name, states[name], lambda: delivered(name).distinct())
    runs = frames["run_files"].select(F.col("id").alias("run_id"), F.lit(1).alias("listed")).distinct()
    for name in RUN_TABLES:
        # Copies meet in the task that writes their slice of the run, so one shuffle serves both.
        once = lambda: in_slices(delivered(name), delivered(name), *RUN_TABLE_KEYS[name]).distinct().drop("slice")
        marked = lambda: once().join(per_run(runs), "run_id", "left").withColumn("known", F.coalesce("listed", F.lit(0))).drop("listed")
        states[name] += states["run_files"]
        rows = store.part(name, states[name], marked, ("known", "run_id"))
        frames[name], set_aside[name] = (rows.where(F.col("known") == k).select(*SCHEMAS[name].names) for k in (1, 0))
    return StoredTables(spark, frames, set_aside, "-".join(states.values()))


def stored_counts(tables: StoredTables) -> DataFrame:
    """Rows kept and set aside per table and run; library tables have no run."""
    def counts(name: str, rows: DataFrame, kept: bool) -> DataFrame:
        run = F.col("run_id") if name in RUN_TABLES else F.lit(None).cast("bigint")
        n = rows.groupBy(*(["run_id"] if name in RUN_TABLES else [])).count()
        zero = F.lit(0).cast("bigint")
        return n.select(F.lit(name).alias("table_name"), run.alias("run_id"), (F.col("count") if kept else zero).alias("rows_kept"), (zero if kept else F.col("count")).alias("rows_quarantined"))

    parts = [counts(name, tables[name], True) for name in [*RUN_TABLES, *LIBRARY_TABLES]]
    return reduce(DataFrame.unionByName, [*parts, *(counts(name, rows, False) for name, rows in tables.set_aside.items())])
