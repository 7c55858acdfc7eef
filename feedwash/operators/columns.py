"""Column-set operators: renaming, projecting, key filtering, de-duplicating."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from feedwash.plans.spec import CLEAN_COLUMNS, KEY_COLUMNS, RAW_COLUMNS

# Default renames: each raw field to its lower-case form.
DEFAULT_NAMES = {raw: raw.lower() for raw in RAW_COLUMNS}


def normalize_names(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename the raw feed columns to lower snake case; other columns keep their names.

    ``mapping`` overrides the default name of any raw column. Values, types,
    column order and rows are unchanged.
    """
    names = dict(DEFAULT_NAMES)
    if mapping:
        names.update(mapping)
    present = {k: v for k, v in names.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def order_columns(df: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Project ``columns`` in the given order; rows are not reordered."""
    return df.select(*columns)


def require_keys(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Drop a row when any of ``keys`` is NULL; NULLs elsewhere survive."""
    return df.na.drop(how="any", subset=list(keys))


def dedupe_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each group equal in ``columns`` (all columns by default).

    NULL equals NULL. Planned as a partial aggregate, one exchange on the
    columns and a final aggregate, so copies merge before the shuffle.
    """
    if columns is None:
        return df.distinct()
    return df.dropDuplicates(list(columns))
