"""Jobs that ingest raw CSV lines into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans import bronze
from smeltery.sources.delivery import unpack_archive
from smeltery.sources.extracts import read_line_archive
from smeltery.warehouse import AUDIT, Warehouse, loads
from smeltery.warehouse.run_log import Run


def load_bronze(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Unpack and ingest the archived CSV files; return all rows of the six bronze tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    loads.load_bronze(Run(warehouse), unpack_archive(spark, source_dir))
    return bronze.union_bronze_tables(warehouse.bronze())


def bronze_rejects(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine archived lines with the wrong field count so they can be corrected upstream."""
    quarantine = (warehouse or Warehouse.scratch(spark)).table(
        AUDIT, loads.REJECTED_LINES
    )
    quarantine.replace(
        bronze.get_rejected_lines(
            bronze.filter_data_lines(read_line_archive(spark, source_dir))
        )
    )
    return quarantine.read()


def bronze_file_gate(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    max_rejects: int = bronze.MAX_REJECTS,
) -> DataFrame:
    """Ingest archived files that pass header and reject limit checks; return each file's status."""
    lines = read_line_archive(spark, source_dir)
    run = Run(warehouse or Warehouse.scratch(spark))
    return loads.land_accepted_files(
        run, lambda feed: lines.filter(f"feed = '{feed.name}'"), max_rejects
    )
