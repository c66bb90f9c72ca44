"""Reading the ensemble's stored tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers
return lazy DataFrames; filters and projections applied later reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sites", "species_props", "rock_oxides", "run_manifest", "dust_schedule", "flux_rows", "flux_text",
    "dust_series", "profile_rows", "climate_cells", "forcing_rows", "run_files", "download_list",
    "sweep_manifest", "sweep_flux", "climate_pieces",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of the ensemble folder ``folder``."""
    return spark.read.parquet(table_path(folder, name))
