"""CSV and text-file readers and writers that keep every character of the data.

Passages are read as text bound by header name (no type inference, which would
turn ids like ``1E7013131796`` into numbers), with quoted multi-line fields,
doubled quotes and outer spaces intact. Only an empty unquoted field is null.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from textfold.functions.text import normalize_newlines
from textfold.sources.tables import CLASS_COLUMNS, PASSAGE_COLUMNS

# Reader options that keep CSV fields byte for byte. The parser reports an empty
# unquoted field as ``nullValue`` and a quoted "" as ``emptyValue``; a marker that
# cannot occur in text keeps the two apart, so only the unquoted one becomes null.
_NULL_MARK = "\u0000null\u0000"
CSV_READ = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
            "inferSchema": "false", "mode": "FAILFAST", "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "nullValue": _NULL_MARK, "emptyValue": ""}
# Writer options: quote where needed, double inner quotes, never trim.
CSV_WRITE = {"header": "true", "escape": '"', "quote": '"', "quoteAll": "false",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "nullValue": "", "emptyValue": '""', "encoding": "UTF-8", "lineSep": "\n"}


# File names and bytes that a reading task holds at once, and how many such tasks each core gets in turn.
_NAMES_AT_ONCE = 10_000
_BYTES_AT_ONCE = 16 << 20
_READERS_PER_CORE = 4


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """``columns`` as strings, bound by the header of the ``file`` that each row is in.

    Files read together may order their columns differently. The headers are read first, from the
    start of each file, and files with the same header are then parsed together, once.
    """
    headers: dict[tuple[str, ...], list[str]] = {}
    for file in spark.read.schema("value string").options(**CSV_READ).csv(path).inputFiles():
        names = tuple(spark.read.options(**CSV_READ).csv(unquote(file)).columns)
        if names and not set(columns) <= set(names):
            raise ValueError(f"{file} lacks some of the columns {columns}")
        headers.setdefault(names, []).append(unquote(file))
    headers.pop((), None)  # empty files
    parts = []
    for names, own in headers.items():
        rows = spark.read.schema(StructType([StructField(n, StringType()) for n in names])).options(**CSV_READ).csv(own)
        parts.append(rows.select(F.col("_metadata.file_path").alias("file"), *(F.col(f"`{c}`") for c in columns)))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in ["file", *columns]))
    return reduce(DataFrame.unionByName, parts)


def read_discourses(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """A passages CSV as ``discourse_id, essay_id, discourse_text, discourse_type[, label]``."""
    cols = PASSAGE_COLUMNS if labelled else PASSAGE_COLUMNS[:4]
    return read_csv_text(spark, path, cols).select(*cols)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """A prediction table or its template: id as text, class columns as doubles."""
    df = read_csv_text(spark, path, ["discourse_id", *CLASS_COLUMNS])
    return df.select(F.col("discourse_id"), *(F.col(c).cast("double").alias(c) for c in CLASS_COLUMNS))


def _file_names(df: DataFrame) -> DataFrame:
    """The ``name`` of every file behind a file scan, the empty ones too, which the scan gives no row for.

    The listing stays in the JVM and becomes a table there, in one call for any number of files.
    """
    paths = df.sparkSession.range(1).select(F.explode(F.lit(df._jdf.inputFiles())).alias("path"))
    return paths.select(F.substring_index("path", "/", -1).alias("name"))


def _mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder in a file system that all machines have mounted, or None for other stores."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _read_mounted(spark: SparkSession, folder: str) -> DataFrame:
    """``name, content`` of the text files in a mounted folder.

    One task lists the names and many read the files, so the driver holds nothing for any of them.
    As in Spark's own readers, names that begin with a dot or an underscore are left out.
    """
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            with os.scandir(folder) as entries:
                for entry in entries:
                    if entry.name.endswith(".txt") and entry.name[0] not in "._" and entry.is_file():
                        found.append(entry.name)
                    if len(found) == _NAMES_AT_ONCE:
                        yield pa.record_batch([pa.array(found, pa.string())], names=["name"])
                        found = []
            yield pa.record_batch([pa.array(found, pa.string())], names=["name"])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(read: list[tuple[str, bytes]]) -> pa.RecordBatch:
            return pa.record_batch([pa.array([n for n, _ in read], pa.string()), pa.array([c for _, c in read], pa.binary())],
                                   names=["name", "content"])

        for batch in batches:
            read, size = [], 0
            for name in batch.column(0).to_pylist():
                with open(os.path.join(folder, name), "rb") as fh:
                    read.append((name, fh.read()))
                size += len(read[-1][1])
                if size > _BYTES_AT_ONCE:
                    yield batch_of(read)
                    read, size = [], 0
            yield batch_of(read)

    tasks = _READERS_PER_CORE * spark.sparkContext.defaultParallelism
    listed = spark.range(0, 1, 1, 1).mapInArrow(names, "name string")
    return listed.repartition(tasks).mapInArrow(contents, "name string, content binary")


def read_essays(spark: SparkSession, root: str, splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """One row per ``<root>/<split>/<essay_id>.txt``: id, folder and the whole text.

    CR LF and lone CR become LF, as in text-mode reading; all else is kept. Ids
    come from file names and stay text. A zero-byte file gives a row with an empty
    text. Folders in a mounted file system are listed and read by tasks. Other stores are read through
    Spark, whose driver then holds a few hundred bytes or more for every file.
    """
    frames = []
    for split in splits:
        path = f"{root.rstrip('/')}/{split}"
        folder = _mounted_folder(spark, path)
        if folder is not None:
            frames.append(_essay_rows(_read_mounted(spark, folder), F.col("name"), split))
            continue
        df = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path)
        frames.append(_essay_rows(df, F.substring_index("path", "/", -1), split))
        # File names are percent-encoded here; a plus sign stands for itself.
        empty = _file_names(df).join(df.select(F.col("_metadata.file_name").alias("name")), "name", "left_anti")
        name = F.url_decode(F.replace(F.col("name"), F.lit("+"), F.lit("%2B")))
        frames.append(_essay_rows(empty.withColumn("content", F.lit(b"")), name, split))
    return reduce(DataFrame.unionByName, frames)


def _essay_rows(df: DataFrame, name: Column, split: str) -> DataFrame:
    return df.select(F.regexp_extract(name, r"(?s)(.*)\.txt$", 1).alias("essay_id"), F.lit(split).alias("split"),
                     normalize_newlines(F.decode(F.col("content"), "UTF-8")).alias("essay_text"))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write with a header and no index, replacing ``path``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE).csv(path)


def write_folds(folded: DataFrame, path: str) -> None:
    """The folded passages table as CSV with a header; a rerun replaces the folder."""
    write_csv(folded.select(*PASSAGE_COLUMNS, F.col("kfold").cast("int")), path)


def read_folds(spark: SparkSession, path: str) -> DataFrame:
    df = read_csv_text(spark, path, [*PASSAGE_COLUMNS, "kfold"])
    return df.select(*PASSAGE_COLUMNS, F.col("kfold").cast("int"))


def write_predictions(scores: DataFrame, root: str, fold: int) -> str:
    """One fold's ``discourse_id`` and class columns as CSV under ``<root>/preds_<fold>``.

    Only that fold's folder is replaced; other folds stay as they were.
    """
    path = f"{root.rstrip('/')}/preds_{fold}"
    write_csv(scores.select("discourse_id", *CLASS_COLUMNS), path)
    return path


def add_to_report(rows: DataFrame, output: str, name: str, run_id: str) -> None:
    """Append ``rows`` under the run's id to the table ``<output>/<name>``; nothing there is replaced."""
    rows.select(F.lit(run_id).alias("run_id"), "*").write.mode("append").parquet(f"{output.rstrip('/')}/{name}")
