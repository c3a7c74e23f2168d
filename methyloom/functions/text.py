"""Column expressions over labels, sex codes, barcodes and file names.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# File-name endings of the two colour channels of a scanner file.
GREEN_SUFFIX = "_Grn.idat"
RED_SUFFIX = "_Red.idat"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def before_first(c: str | Column, delimiter: str) -> Column:
    """Text before the first literal occurrence of ``delimiter`` (the whole
    text when absent; NULL stays NULL).  The delimiter is never a pattern."""
    return F.substring_index(col_(c), delimiter, 1)


def strip_spaces(c: str | Column) -> Column:
    """Remove every U+0020 space; tabs and other white space stay."""
    return F.replace(col_(c), F.lit(" "), F.lit(""))


def encode_sex(c: str | Column) -> Column:
    """`M` for m/male, `F` for f/female (any case, no surrounding spaces),
    otherwise `NA`."""
    low = F.lower(col_(c))
    return (F.when(low.isin("m", "male"), F.lit("M"))
            .when(low.isin("f", "female"), F.lit("F"))
            .otherwise(F.lit("NA")))


def patient_of(barcode: str | Column) -> Column:
    """Patient barcode: the first three `-`-separated fields."""
    return F.substring_index(col_(barcode), "-", 3)


def sample_code(barcode: str | Column) -> Column:
    """First two characters of the fourth barcode field (NULL when absent)."""
    field = F.split_part(col_(barcode), F.lit("-"), F.lit(4))
    return F.when(F.length(field) > 0, F.substring(field, 1, 2))


def case_control(barcode: str | Column) -> Column:
    """`case` below 10, `normal` below 20, else `control` (also when the
    code is missing or not a number)."""
    code = sample_code(barcode).try_cast("int")
    return (F.when(code < 10, F.lit("case"))
            .when(code < 20, F.lit("normal"))
            .otherwise(F.lit("control")))


def channel_suffix_stripped(path: str | Column) -> Column:
    """Path without its `_Grn.idat` / `_Red.idat` ending; NULL when the path
    is not a plain scanner file (endings are case-sensitive)."""
    p = col_(path)
    ok = p.endswith(GREEN_SUFFIX) | p.endswith(RED_SUFFIX)
    return F.when(ok, F.substring(p, F.lit(1), F.length(p) - F.lit(len(GREEN_SUFFIX))))


def channel_of(path: str | Column) -> Column:
    p = col_(path)
    return F.when(p.endswith(GREEN_SUFFIX), F.lit("Grn")).when(p.endswith(RED_SUFFIX), F.lit("Red"))


def last_segment(path: str | Column) -> Column:
    return F.substring_index(col_(path), "/", -1)


def group_folder_name(c: str | Column) -> Column:
    """Folder-safe group name: spaces removed and `/` turned into `-`."""
    return F.replace(strip_spaces(c), F.lit("/"), F.lit("-"))
