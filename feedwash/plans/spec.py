"""Cleaning specifications and the flagship raw-to-clean transformation.

A spec lists, for each output column, the raw column it comes from, the repair
applied to it and whether the column is a required key. ``clean_table`` turns a
spec into one projection, one key filter and one ``distinct``, so Catalyst
collapses the whole repair into a single whole-stage-codegen stage before the
only shuffle (the de-duplication, with map-side partial aggregation).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwash.functions.parse import parse_date, parse_money
from feedwash.functions.text import (
    ASCII_ALNUM_SPACE,
    digits_only,
    empty_to_null,
    repair_location,
    trim_spaces,
)

# The nine raw field names of a sales feed, in file order.
RAW_COLUMNS = (
    "STORE_ID",
    "STORE_LOCATION",
    "PRODUCT_CATEGORY",
    "PRODUCT_ID",
    "MRP",
    "CP",
    "DISCOUNT",
    "SP",
    "Date",
)

# The nine clean column names, in output order.
CLEAN_COLUMNS = (
    "store_id",
    "store_location",
    "product_category",
    "product_id",
    "mrp",
    "cp",
    "discount",
    "sp",
    "date",
)

TEXT_COLUMNS = ("store_id", "store_location", "product_category", "product_id")
MONEY_COLUMNS = ("mrp", "cp", "discount", "sp")
KEY_COLUMNS = ("store_id", "product_id")


@dataclass(frozen=True)
class FieldRule:
    """How one clean column is made from one raw column.

    ``repair`` must map NULL to NULL, as every repair in ``feedwash.functions``
    does; ``clean_table`` relies on it to drop rows whose raw key is NULL
    before any repair runs.
    """

    source: str
    target: str
    repair: Callable[[Column], Column]
    required: bool = False


@dataclass(frozen=True)
class CleanSpec:
    """An ordered set of field rules; the order is the output column order."""

    rules: tuple[FieldRule, ...]

    @property
    def targets(self) -> tuple[str, ...]:
        return tuple(r.target for r in self.rules)

    @property
    def sources(self) -> tuple[str, ...]:
        return tuple(r.source for r in self.rules)

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(r.target for r in self.rules if r.required)

    def with_repair(self, target: str, repair: Callable[[Column], Column]) -> CleanSpec:
        """A copy of the spec with the repair of ``target`` replaced."""
        if target not in self.targets:
            raise KeyError(target)
        return CleanSpec(
            tuple(replace(r, repair=repair) if r.target == target else r for r in self.rules)
        )

    def expressions(self) -> list[Column]:
        """The repaired columns, aliased to their output names."""
        return [r.repair(F.col(r.source)).alias(r.target) for r in self.rules]


def _text(col: Column) -> Column:
    return empty_to_null(trim_spaces(col))


def _product_id(col: Column) -> Column:
    return empty_to_null(digits_only(col))


def retail_spec(
    money_type: str = "double",
    location_chars: str = ASCII_ALNUM_SPACE,
) -> CleanSpec:
    """The retail sales spec: four repaired text columns, four amounts, one date.

    ``money_type`` may be ``"decimal(12,2)"`` for exact cents, and
    ``location_chars`` widens the characters a location keeps.
    """

    def location(col: Column) -> Column:
        return empty_to_null(repair_location(col, location_chars))

    def money(col: Column) -> Column:
        return parse_money(col, money_type)

    return CleanSpec(
        (
            FieldRule("STORE_ID", "store_id", _text, required=True),
            FieldRule("STORE_LOCATION", "store_location", location),
            FieldRule("PRODUCT_CATEGORY", "product_category", _text),
            FieldRule("PRODUCT_ID", "product_id", _product_id, required=True),
            FieldRule("MRP", "mrp", money),
            FieldRule("CP", "cp", money),
            FieldRule("DISCOUNT", "discount", money),
            FieldRule("SP", "sp", money),
            FieldRule("Date", "date", parse_date),
        )
    )


RETAIL_SPEC = retail_spec()


def repair_rows(df: DataFrame, spec: CleanSpec = RETAIL_SPEC, keep: Sequence[str] = ()) -> DataFrame:
    """Every input row repaired and typed, keys not yet filtered, nothing merged.

    Columns named in ``keep`` (such as ``source_file``) pass through unchanged
    after the repaired ones.
    """
    return df.select(*spec.expressions(), *[F.col(c) for c in keep])


def keys_present(spec: CleanSpec = RETAIL_SPEC) -> Column:
    """True when every required column of a repaired row is non-null."""
    cond = F.lit(True)
    for c in spec.required:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_table(df: DataFrame, spec: CleanSpec = RETAIL_SPEC) -> DataFrame:
    """Raw rows to clean rows: repair, drop rows missing a key, keep each row once.

    Equality for the merge is over all output columns, NULL equal to NULL and
    text case-sensitive; amounts compare as numbers, so ``$40`` and ``$40.00``
    merge.
    """
    raw_keys = F.lit(True)
    for r in spec.rules:
        if r.required:
            raw_keys = raw_keys & F.col(r.source).isNotNull()
    # A NULL raw key stays NULL after its repair, so those rows are dropped at
    # the scan (the condition is pushed to Parquet) before any repair runs.
    repaired = repair_rows(df.where(raw_keys), spec)
    return repaired.na.drop(how="any", subset=list(spec.required)).distinct().select(*spec.targets)
