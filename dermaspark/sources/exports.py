"""Raw export files: CSV product/review exports and dictionary text files.

CSV exports are read with a header, RFC 4180 quoting (a doubled quote inside
a quoted field is a quote) and fields that may span lines. Columns are matched
by name, not position, values are cast to the declared type with ``try_cast``
(a malformed number becomes NULL instead of failing the job), and the usual
missing-value markers become NULL. Review shards are read one file at a time
and unioned by name in list order, so shards whose column order or column set
differ still line up; each row keeps the number of the shard it came from.

Because quoted fields may span lines, a CSV file is read twice to find its records
(``csv_records``): convert the exports to Parquet once and run every job on that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dermaspark.sources import schemas, storage
from dermaspark.sources.csv_records import read_records

# Field texts read as missing: pandas' default missing-value markers, so that
# exports read here match how they read elsewhere. The empty string comes first.
NA_MARKERS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
              "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def _typed(raw: DataFrame, schema: T.StructType, *extra: str) -> DataFrame:
    present = set(raw.columns)
    cols = list(extra)
    for field in schema.fields:
        if field.name in present:
            text = F.col(f"`{field.name}`")
            value = F.when(text.isin(*NA_MARKERS), F.lit(None)).otherwise(text)
            cols.append(value.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_export_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One CSV export file (or folder) as a typed DataFrame of ``schema``."""
    return _typed(read_records(spark, path), schema)


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    """The product export CSV as a typed product table."""
    return read_export_csv(spark, path, schemas.PRODUCTS)


def read_review_shards(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Union of review shard files in list order, with ``row_no``, the record's position in its file.

    ``shard`` is the 1-based position in ``paths`` and ``review_seq`` grows with shard
    and position, unless the file carries its own. A path may also be a folder of files
    that continue each other in the order of their names.
    """
    frames = []
    for i, p in enumerate(paths, start=1):
        df = _typed(read_records(spark, p), schemas.REVIEWS, "_record").withColumnRenamed("_record", "row_no")
        numbered = df.withColumn("shard", F.coalesce(F.col("shard"), F.lit(i)))
        own = F.shiftleft(F.col("shard").cast("bigint"), 34) + F.col("row_no")
        frames.append(numbered.withColumn("review_seq", F.coalesce("review_seq", own)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_dictionary_files(spark: SparkSession, path: str) -> DataFrame:
    """``(source_file, line_no, line)`` from sectioned dictionary text files.

    Each file is read whole (one row per file, so one file is one task), split
    on line breaks and numbered from 1; a trailing line break adds no line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"), F.col("value"))
    lines = files.select(
        "source_file", F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias("i", "line"))
    return lines.select("source_file", (F.col("i") + 1).cast("bigint").alias("line_no"), "line")


def convert_review_exports(spark: SparkSession, paths: list[str], location: str) -> DataFrame:
    """Publish CSV review exports as one typed, numbered review table at ``location`` and return it."""
    return spark.read.parquet(storage.publish(spark, read_review_shards(spark, paths), location))


def convert_exports(spark: SparkSession, products_csv: str, review_csvs: list[str], dictionary_path: str,
                    out_folder: str) -> None:
    """Write the raw exports as the Parquet input folder every job reads.

    Produces ``products.parquet``, ``reviews.parquet`` and
    ``dictionary_lines.parquet`` in ``out_folder`` (which must not hold them
    yet). Reviews are written in shard order. ``lexicon``, ``requests``,
    ``form_requests`` and ``model_answers`` come from their own systems and
    are added to the folder as Parquet by their producers.
    """
    base = out_folder.rstrip("/")
    read_products_csv(spark, products_csv).write.mode("errorifexists").parquet(f"{base}/products.parquet")
    (read_review_shards(spark, review_csvs).drop("row_no").sortWithinPartitions("shard", "review_seq")
     .write.mode("errorifexists").parquet(f"{base}/reviews.parquet"))
    read_dictionary_files(spark, dictionary_path).write.mode("errorifexists").parquet(
        f"{base}/dictionary_lines.parquet")
