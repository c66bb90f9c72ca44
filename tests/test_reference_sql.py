"""Every job that has reference SQL returns exactly what the SQL states."""

import math
import os

import duckdb
import pytest

from conftest import data_root
from regolith.functions.reference_sql import jobs_with_reference_sql, reference_sql
from regolith.plans import jobs

TABLES = ("sites", "species_props", "rock_oxides", "run_manifest", "dust_schedule", "flux_rows", "dust_series",
          "profile_rows", "climate_cells", "climate_pieces", "forcing_rows", "run_files", "download_list")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canonical(rows, columns):
    out = []
    for r in rows:
        vals = []
        for c in columns:
            v = r[c]
            if isinstance(v, float):
                v = None if math.isnan(v) else float(f"{v:.9g}")
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in t))


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12)
    return a == b


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", jobs_with_reference_sql())
def test_job_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    got = getattr(jobs, name)(spark, path)
    cols = got.columns
    want = duck(path).execute(reference_sql(name)).fetchdf()
    assert sorted(want.columns) == sorted(cols)
    got_rows = canonical([r.asDict() for r in got.collect()], cols)
    want_rows = canonical(want[cols].astype(object).where(want[cols].notna(), None).to_dict("records"), cols)
    assert len(got_rows) == len(want_rows)
    for g, w in zip(got_rows, want_rows):
        assert all(close(x, y) for x, y in zip(g, w)), (name, g, w)
