"""Unpack exports delivered as tables (one file or line per row) back into files.

Spark generates its own output file names, so the original name is embedded in a label that the readers strip.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, left, length, lit, when

from mailtally.sources.files import format_file_name_label


def unpack_csv_exports(exports: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` as a CSV file below ``archive_year=N`` in a new folder.

    The label is a comment line before the header. A last record without a line end gets one, which means the same.
    """
    content = col("content")
    parallelism = exports.sparkSession.sparkContext.defaultParallelism
    without_trailing_lf = when(
        content.endswith("\n"), left(content, length(content) - 1)
    )
    text = concat(
        format_file_name_label("\n"),
        without_trailing_lf.otherwise(concat(content, lit("\r"))),
    )
    # File creation dominates the write time, so spread even a small table across all cores.
    df = (
        exports.repartition(parallelism, "file_name")
        if len(exports.inputFiles()) < parallelism
        else exports
    )
    df.select("archive_year", text).write.partitionBy("archive_year").option(
        "maxRecordsPerFile", 1
    ).text(output_dir)


def unpack_json_lines(lines: DataFrame, output_dir: str) -> None:
    """Write lines prefixed with their file name label and a tab to a new directory, one file per task."""
    lines.filter("line_text IS NOT NULL").select(
        concat(format_file_name_label("\t"), "line_text")
    ).write.text(output_dir)
