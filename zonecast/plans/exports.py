"""Booking export repair and parsing jobs over a table of numbered raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.sources.exports import parse_repaired_lines, repair_lines, write_repaired_text
from zonecast.sources.tables import read_table
from zonecast.workspace import fingerprint, job_path, new_version


def booking_csv_repair(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Repair every exported line and write the cleaned text in line order. The text
    replaces any earlier output at ``output_path``, by default this input's own folder
    under the shared job folder. Returns the repaired ``(line_no, line)`` rows."""
    repaired = repair_lines(read_table(spark, data_dir, "booking_csv_lines"))
    write_repaired_text(repaired, output_path or job_path(spark, "repaired_exports", fingerprint(data_dir)))
    return repaired


def booking_line_parse(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed booking rows from the repaired export lines; header and empty lines are
    dropped and lines that break RFC 4180 or the declared types are written with their
    line number and reason to ``quarantine_path`` (replaced) or, by default, to a new
    version folder under the shared job folder."""
    repaired = repair_lines(read_table(spark, data_dir, "booking_csv_lines"))
    rows, quarantine = parse_repaired_lines(repaired, keep=True)
    if quarantine_path:
        quarantine.write.mode("overwrite").parquet(quarantine_path)
    else:
        quarantine.write.parquet(new_version(job_path(spark, "export_quarantine", fingerprint(data_dir))))
    return rows
