"""Reading the input tables with declared schemas, and the shared cleaning rules.

A directory holds one Parquet file (or folder) per table, named ``<table>.parquet``.
Cleaning is the same for every job:

* NaN becomes null in every double column, so that one NaN cannot poison a sum or
  shift a median, and a missing sub-score keeps its row out of target-decoy counts;
* exact repeated rows (re-delivered runs) count once.  Per-run tables are
  deduplicated on their natural key, whose equal rows are exact copies; this hashes
  a few columns instead of all of them.

Deduplication is an aggregation with a map-side partial step, so copies collapse
inside each input partition before anything is shuffled: even a single row delivered
millions of times never gathers on one task. (Hash-partitioning on the join key first
would save one shuffle but would send every copy of a hot row to one task.)
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diaspark.sources.schemas import RUN_TABLE_KEYS, SCHEMAS, SPECTRUM_PEAK


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table exactly as stored, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column, keeping column order."""
    cols = [
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def clean(df: DataFrame, name: str) -> DataFrame:
    """NaN to null, then one row per natural key (per-run tables) or distinct rows."""
    df = nan_as_null(df)
    if name in RUN_TABLE_KEYS:
        return df.dropDuplicates(RUN_TABLE_KEYS[name])
    if name == "peptide_protein_mapping":
        return df.distinct()
    return df


def spectrum_peaks(tables: Tables) -> DataFrame:
    """The measured peaks of all runs; a repeated one counts once, as it would double a sum."""
    return nan_as_null(tables.spark.read.schema(SPECTRUM_PEAK).parquet(table_path(tables.base, "spectrum_peak"))).distinct()


class Tables:
    """Lazy accessor for the cleaned input tables of one directory."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base, name)

    def override(self, name: str, df: DataFrame, cleaned: bool = False) -> Tables:
        """Use ``df`` as table ``name`` (for example the stored rows of some runs)."""
        self._cache[name] = df if cleaned else clean(df, name)
        return self

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = clean(self.raw(name), name)
        return self._cache[name]

    def global_scores(self, name: str) -> DataFrame:
        """Experiment-wide score rows (``context = 'global'``) of score_peptide or score_protein."""
        return self[name].filter(F.col("context") == "global")
