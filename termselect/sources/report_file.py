"""The report as one UTF-8 text file, one line per report line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_report(report: DataFrame, folder: str) -> None:
    """Write ``line_no, line`` rows as a single text file in ``folder``.

    The report has at most one line per category plus one, so it is gathered
    into one task and written in line order; every line ends with a newline.
    No success marker is written next to it, so the folder holds exactly the
    report file.
    """
    (
        report.repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("errorifexists")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .option("lineSep", "\n")
        .text(folder)
    )


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report file back as ``line_no, line`` (1-based, in file order)."""
    whole = spark.read.text(folder, wholetext=True)
    # Each file is read whole (the report is one small file); the final newline
    # leaves one empty piece at the end, which is not a line.
    pieces = whole.select(F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"), F.size(F.split(F.col("value"), "\n", -1)).alias("n"))
    return pieces.filter(F.col("pos") < F.col("n") - 1).select((F.col("pos") + 1).cast("int").alias("line_no"), "line")
