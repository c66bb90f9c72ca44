"""Builders of small input tables for tests."""

from pyspark.sql import DataFrame, SparkSession

FLUX_DDL = "run_dir string, file_name string, row_no bigint, time double, terms map<string,double>"
PROFILE_DDL = "run_dir string, file_name string, row_no bigint, depth double, time double, vals map<string,double>"
SPECIES_DDL = "species string, molar_mass double, charge int, kind string"
MANIFEST_DDL = ("batch string, row_no bigint, newrun_id string, site string, duration double, dustsp string, "
                "dustsp_2nd string, dustrate double, dustrate_2nd double, dustrad bigint, max_time double, "
                "dust_ts_fn string, climatedir string")

SPECIES = [
    ("cc", 100.089, None, "carbonate"), ("dlm", 184.403, None, "carbonate"), ("gbas", 120.496, None, "feedstock"),
    ("ca", 40.078, 2, "cation"), ("mg", 24.305, 2, "cation"), ("k", 39.098, 1, "cation"), ("na", 22.99, 1, "cation"),
]


def flux(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, FLUX_DDL)


def profiles(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, PROFILE_DDL)


def species(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SPECIES, SPECIES_DDL)


def manifest(spark: SparkSession, rows) -> DataFrame:
    full = []
    for r in rows:
        d = dict(batch="b1", row_no=1, newrun_id=None, site="site_001", duration=15.0, dustsp="gbas", dustsp_2nd="amnt",
                 dustrate=100.0, dustrate_2nd=0.0, dustrad=100, max_time=None, dust_ts_fn=None, climatedir="NA")
        d.update(r)
        full.append(tuple(d[k.split()[0]] for k in MANIFEST_DDL.split(", ")))
    return spark.createDataFrame(full, MANIFEST_DDL)


def rows_by(df: DataFrame, *keys):
    return sorted((r.asDict() for r in df.collect()), key=lambda r: tuple(r[k] for k in keys))
