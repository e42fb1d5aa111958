"""Read text files as DataFrames of lines, and restore archived lines to text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.storage.scratch import new_scratch_path

# Sort keys that order the output of read_lines by file name, then by position in the file.
FILE_ORDER = ("file_name", "block_start", "line_id")
RESTORED_LINE_END = "\n"


def read_text(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read the files at ``path`` into a ``line_text`` column, including headers and blank lines.

    Lines are split on ``line_sep``, or on LF, CRLF and CR by default. Compression is inferred
    from the file extension.
    """
    return spark.read.text(path, lineSep=line_sep).toDF("line_text")


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read lines like :func:`read_text`, adding each line's source file and position.

    ``line_id`` is unique and monotonically increasing within each file block.
    """
    return spark.read.text(path, lineSep=line_sep).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def stream_lines(
    spark: SparkSession,
    input_dir: str,
    line_sep: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream text files from ``input_dir`` and its subdirectories, one row per line."""
    reader = spark.readStream.schema("line_text STRING")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(input_dir, lineSep=line_sep, recursiveFileLookup=True)


def restore_files(lines_df: DataFrame) -> str:
    """Write archived lines, unchanged and in order, as text files in a new scratch directory."""
    output_dir = new_scratch_path(lines_df.sparkSession, "files")
    lines_df.select("line_text").write.text(output_dir, lineSep=RESTORED_LINE_END)
    return output_dir
