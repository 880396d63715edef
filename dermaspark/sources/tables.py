"""Reading the raw input tables of one data set with declared schemas."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermaspark.sources import schemas

#: Session setting that names the version of the input tables for all jobs.
VERSION_SETTING = "spark.dermaspark.inputVersion"


def nan_to_null(df: DataFrame, columns) -> DataFrame:
    """Replace NaN by NULL in the given double columns, keeping column order."""
    cols = set(columns)
    return df.select(*[
        F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


@dataclass(frozen=True)
class Inputs:
    """The raw tables of one data set, stored as ``<folder>/<name>.parquet``.

    ``version`` optionally names the data set's version (for example an export
    date); by default it is the session's ``VERSION_SETTING``. When there is one,
    derived snapshots are keyed by it instead of by a listing of the input files,
    which is slow on object stores holding many files.
    """

    spark: SparkSession
    folder: str
    version: str | None = None

    def fingerprint(self, names) -> str:
        """Key of derived tables: the caller's version, else a hash of the files' listing."""
        from dermaspark.sources import storage

        version = self.version or self.spark.conf.get(VERSION_SETTING, None)
        if version:
            return hashlib.md5(f"{self.folder.rstrip('/')}@{version}".encode("utf-8")).hexdigest()[:16]
        return storage.input_fingerprint(self.spark, [self.path(n) for n in names])

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """The table exactly as stored, read with its declared schema."""
        return self.spark.read.schema(schemas.BY_NAME[name]).parquet(self.path(name))

    def typed(self, name: str) -> DataFrame:
        """The table with NaN turned into NULL where NaN means missing."""
        return nan_to_null(self.raw(name), schemas.NAN_COLUMNS.get(name, ()))

    def products(self) -> DataFrame:
        return self.typed("products")

    def reviews(self) -> DataFrame:
        return self.typed("reviews")

    def dictionary_lines(self) -> DataFrame:
        return self.raw("dictionary_lines")

    def lexicon(self) -> DataFrame:
        return self.raw("lexicon")

    def requests(self) -> DataFrame:
        return self.raw("requests")

    def form_requests(self) -> DataFrame:
        return self.raw("form_requests")

    def model_answers(self) -> DataFrame:
        return self.raw("model_answers")
