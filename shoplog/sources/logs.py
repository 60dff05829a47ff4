"""The collector's log files: delivered lines, the processed log, folder scans."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplog.functions.text import file_name, is_txt_name, parent_folder


def txt_deliveries(log_lines: DataFrame) -> DataFrame:
    """Delivered lines of '*.txt' log files only ('.TXT', '.log', hidden
    '.crc' and '_tmp' files are skipped)."""
    return log_lines.where(is_txt_name(file_name(F.col("file_path"))))


def processed_log(log_lines: DataFrame) -> DataFrame:
    """The log folder's state after every delivery: one row per
    (file_path, line_no) of each '*.txt' file's latest delivery.

    A later delivery replaces the earlier copy, shorter or longer.  Copies of a
    row within one delivery are taken once.  Plan: the lines are shuffled once,
    by file_path; a window takes each file's latest landing time, and the exact
    distinct (copies are equal rows) reuses that partitioning as a hash
    aggregate.  A file_path group is one collector file's deliveries, which the
    per-second file layout keeps small."""
    lines = txt_deliveries(log_lines.select("file_path", "line_no", "value", "landed_at"))
    per_file = Window.partitionBy("file_path")
    current = lines.withColumn("latest_landed_at", F.max("landed_at").over(per_file)).where(
        F.col("landed_at") == F.col("latest_landed_at")
    )
    return current.select("file_path", "line_no", "value").distinct()


def processed_log_as_of(log_lines: DataFrame, cutoff) -> DataFrame:
    """The processed log as it stood at ``cutoff``: only deliveries landed by
    then, each file at its latest such delivery."""
    return processed_log(log_lines.where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp")))


def log_scan(processed: DataFrame, folder: str = "logs", recursive: bool = True) -> DataFrame:
    """Lines of files directly in ``folder`` or, when recursive, anywhere
    below it.  Folder names compare exactly; a missing folder gives no rows."""
    path = F.col("file_path")
    if recursive:
        keep = path.startswith(folder + "/")
    else:
        keep = parent_folder(path) == F.lit(folder)
    return processed.where(keep & is_txt_name(file_name(path))).select("file_path", "line_no", "value")


def read_log_folder(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Lines of the '*.txt' files of a folder on any Hadoop file system, one row
    per line, with the file's path.  A missing folder gives no rows.

    Text files carry no line numbers, so this reader returns ``file_path`` and
    ``value``; the stored ``log_lines`` table adds ``line_no`` and delivery times."""
    reader = spark.read.option("pathGlobFilter", "*.txt").option(
        "recursiveFileLookup", str(recursive).lower()
    )
    try:
        df = reader.text(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], "file_path string, value string")
    return df.select(F.col("_metadata.file_path").alias("file_path"), "value")


def file_lines(files: DataFrame) -> DataFrame:
    """Whole text files (``value`` = file content, ``file_path``,
    ``landed_at``) as numbered lines: one row per line, ``line_no`` 1-based,
    split only at line feeds (a carriage return stays part of its line); the
    empty piece after a final line feed is not a line."""
    pieces = F.split(F.col("value"), "\n", -1)
    ends_with_break = F.col("value").endswith("\n")
    lines = files.select(
        "file_path",
        "landed_at",
        F.posexplode(pieces).alias("pos", "line"),
        F.size(pieces).alias("n"),
        ends_with_break.alias("ends_with_break"),
    )
    last_empty = (F.col("pos") == F.col("n") - 1) & F.col("ends_with_break")
    return lines.where(~last_empty & ~((F.col("n") == 1) & (F.col("line") == ""))).select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("line").alias("value"),
        "landed_at",
    )


# File streams skip files dated more than this before the newest one; Spark's own
# setting is a week, and logs land later than that.
ANY_AGE = "36500d"


def text_file_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed '*.txt' log files under ``log_dir`` (recursively) as
    delivery rows (file_path, line_no, value, landed_at).  Each file is read
    whole, which per-second collector files keep small; its modification time
    is its landing time."""
    reader = (
        spark.readStream.format("text")
        .option("maxFileAge", ANY_AGE)
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.txt")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(log_dir).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "value",
    )
    return file_lines(files)
