"""Column expressions that read metadata out of file and directory names.

Run directories carry their parameters in the name:

* plain runs ``<base>_<dustsp>_<field|lab>_tau<duration>``
* segments of a multi-year run ``<base>_<dustsp>_startyear-<Y>_iter-<i>_<field|lab>``

with a decimal point written ``p``.  Flux files are ``[int_]<family>-<species>.txt``
and profile snapshots ``<family>-<NNN>.txt``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_P = r"[0-9]+(?:p[0-9]+)?"
PLAIN_RUN_RE = rf"^(.+)_([^_]+)_(field|lab)_tau({NUM_P})$"
SEGMENT_RUN_RE = rf"^(.+)_([^_]+)_startyear-({NUM_P})_iter-([0-9]+)_(field|lab)$"
FLUX_FILE_RE = r"^(int_)?([^-]+)-(.+)\.txt$"
PROFILE_FILE_RE = r"^(.+)-([0-9]{3})\.txt$"
SEGMENT_MARK_RE = rf"_startyear-({NUM_P})_iter-([0-9]+)_"


def p_number(text: Column) -> Column:
    """``12p5`` -> 12.5 as DOUBLE; NULL when not such a number."""
    return F.when(text.rlike(r"^[0-9]+(p[0-9]+)?$"), F.translate(text, "p", ".").try_cast("double"))


def number(text: Column) -> Column:
    """The value of a text that is written as a number; NULL for any other, names such as ``nan`` included."""
    return F.when(text.rlike("^[-+0-9.eE]+$"), text.try_cast("double"))


def _group(col: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(col, pattern, idx)


def flux_file_fields(file_name: Column) -> dict[str, Column]:
    """flx_type, family, species and a validity flag of a flux file name."""
    ok = file_name.rlike(FLUX_FILE_RE)
    prefix = _group(file_name, FLUX_FILE_RE, 1)
    return {
        "flx_type": F.when(ok, F.when(prefix == "int_", F.lit("int_flx")).otherwise(F.lit("flx"))),
        "family": F.when(ok, _group(file_name, FLUX_FILE_RE, 2)),
        "species": F.when(ok, _group(file_name, FLUX_FILE_RE, 3)),
    }


def flux_domain(run_dir: Column) -> Column:
    """'lab' or 'field' from the run directory name, else NULL.

    A name ending in ``_lab`` or holding ``_lab_tau`` is a lab run, one
    ending in ``_field`` or holding ``_field_tau`` a field run.
    """
    return (
        F.when(run_dir.endswith("_lab"), F.lit("lab"))
        .when(run_dir.endswith("_field"), F.lit("field"))
        .when(run_dir.contains("_lab_tau"), F.lit("lab"))
        .when(run_dir.contains("_field_tau"), F.lit("field"))
    )


def start_year_of(run_dir: Column) -> Column:
    """Number after ``_startyear-`` (``p`` read as ``.``), else 0."""
    raw = F.regexp_extract(run_dir, rf"_startyear-({NUM_P})", 1)
    return F.coalesce(F.when(raw != "", p_number(raw)), F.lit(0.0))


def iter_of(run_dir: Column) -> Column:
    """Integer after ``_iter-``, else NULL."""
    raw = F.regexp_extract(run_dir, r"_iter-([0-9]+)", 1)
    return F.when(raw != "", raw.try_cast("int"))


def run_dir_fields(run_dir: Column) -> dict[str, Column]:
    """Exact parse of a run directory name (plain run or segment).

    domain is taken from its position only, so ``lab`` elsewhere in a field
    run's name never makes it a lab run.
    """
    plain = run_dir.rlike(PLAIN_RUN_RE)
    seg = run_dir.rlike(SEGMENT_RUN_RE)
    return {
        "base": F.when(plain, _group(run_dir, PLAIN_RUN_RE, 1)).when(seg, _group(run_dir, SEGMENT_RUN_RE, 1)),
        "dustsp": F.when(plain, _group(run_dir, PLAIN_RUN_RE, 2)).when(seg, _group(run_dir, SEGMENT_RUN_RE, 2)),
        "domain": F.when(plain, _group(run_dir, PLAIN_RUN_RE, 3)).when(seg, _group(run_dir, SEGMENT_RUN_RE, 5)),
        "is_segment": F.when(plain, F.lit(False)).when(seg, F.lit(True)),
        "start_year": F.when(plain, F.lit(0.0)).when(seg, p_number(_group(run_dir, SEGMENT_RUN_RE, 3))),
        "iter": F.when(seg, _group(run_dir, SEGMENT_RUN_RE, 4).try_cast("int")),
        "duration": F.when(plain, p_number(_group(run_dir, PLAIN_RUN_RE, 4))),
        "is_valid": plain | seg,
    }


def segment_fields(run_dir: Column) -> dict[str, Column]:
    """base, start_year and iter of a segment directory; NULL for other names.

    A segment holds ``_startyear-<Y>_iter-<i>_``; base is the text before
    ``_startyear-``.
    """
    seg = run_dir.rlike(SEGMENT_MARK_RE)
    return {
        "is_segment": seg,
        "base": F.when(seg, F.substring_index(run_dir, "_startyear-", 1)),
        "start_year": F.when(seg, p_number(F.regexp_extract(run_dir, SEGMENT_MARK_RE, 1))),
        "iter": F.when(seg, F.regexp_extract(run_dir, SEGMENT_MARK_RE, 2).try_cast("int")),
    }


def profile_file_fields(file_name: Column) -> dict[str, Column]:
    """family and snapshot of ``<family>-<NNN>.txt``; NULL when it does not fit."""
    ok = file_name.rlike(PROFILE_FILE_RE)
    return {
        "family": F.when(ok, _group(file_name, PROFILE_FILE_RE, 1)),
        "snapshot": F.when(ok, _group(file_name, PROFILE_FILE_RE, 2).try_cast("int")),
    }


def clean_cell(text: Column) -> Column:
    """Strip surrounding white space, then one pair of single quotes; 'NA' is NULL."""
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    unquoted = F.regexp_replace(stripped, r"^'(.*)'$", "$1")
    return F.when(unquoted != "NA", unquoted)


def decimal_text(x: Column, max_decimals: int = 10) -> Column:
    """A number with at least one decimal and no trailing zeros beyond it.

    15.0 -> '15.0', 2.5 -> '2.5'.  Never scientific notation.
    """
    fixed = F.format_string(f"%.{max_decimals}f", x)
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    return F.when(x.isNotNull(), F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed))


def plain_number(x: Column) -> Column:
    """The shortest decimal text that reads back as the DOUBLE ``x``, with a decimal and no exponent.

    100.0 -> '100.0', 1.0E-5 -> '0.00001'.
    """
    text = x.cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign, power = F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 4).try_cast("int")
    digits = F.concat(F.regexp_extract(text, pattern, 2), F.regexp_replace(F.regexp_extract(text, pattern, 3), "0+$", ""))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    rest = F.substring(whole, power + 2, F.length(whole))
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(power.isNull(), text).otherwise(F.concat(sign, F.when(power < 0, small).otherwise(large)))


def p_text(x: Column, max_decimals: int = 10) -> Column:
    """``decimal_text`` with the point written ``p`` (15.0 -> '15p0')."""
    return F.translate(decimal_text(x, max_decimals), ".", "p")
