"""Reading tables out of per-run SQLite result databases (one file per run).

A Spark Python data source: each file is one input partition, opened read-only with
the standard ``sqlite3`` module on the executor that reads it, and rows stream out in
batches. Every row carries ``run`` (the file name up to its first dot). The files must
be on a path every executor can open (a shared mount). Column types come from the
schema given to the reader, or else from the first file's table definition.

    spark.dataSource.register(RunDatabaseSource)
    df = spark.read.format("rundb").option("table", "FEATURE").load("/runs/*.osw")
"""

from __future__ import annotations

import glob
import os
import sqlite3

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

_TYPES = {"INT": LongType(), "INTEGER": LongType(), "REAL": DoubleType(), "DOUBLE": DoubleType(), "FLOAT": DoubleType()}


def run_of(path: str) -> str:
    return os.path.basename(path).strip().split(".")[0]


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


class RunFile(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class RunDatabaseSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "rundb"

    def _files(self) -> list[str]:
        return sorted(glob.glob(self.options["path"]))

    def schema(self) -> StructType:
        files = self._files()
        if not files:
            raise FileNotFoundError(self.options["path"])
        with _connect(files[0]) as con:
            cols = con.execute(f'PRAGMA table_info("{self.options["table"]}")').fetchall()
        fields = [StructField(c[1], _TYPES.get((c[2] or "").upper(), StringType()), True) for c in cols]
        return StructType([StructField("run", StringType(), False), *fields])

    def reader(self, schema: StructType) -> DataSourceReader:
        return RunDatabaseReader(self.options, schema, self._files())


class RunDatabaseReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType, files: list[str]):
        self.table = options["table"]
        self.batch = int(options.get("batchSize", "10000"))
        self.columns = [f.name for f in schema.fields if f.name != "run"]
        self.files = files

    def partitions(self) -> list[InputPartition]:
        return [RunFile(f) for f in self.files]

    def read(self, partition: RunFile):
        run = run_of(partition.path)
        cols = ", ".join(f'"{c}"' for c in self.columns)
        with _connect(partition.path) as con:
            cur = con.execute(f'SELECT {cols} FROM "{self.table}"')
            while True:
                rows = cur.fetchmany(self.batch)
                if not rows:
                    break
                for r in rows:
                    yield (run, *r)
