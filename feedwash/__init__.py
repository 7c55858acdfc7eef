"""feedwash: turn dirty retail sales feeds into typed, de-duplicated tables on Spark."""

from feedwash.plans.spec import CLEAN_COLUMNS, RAW_COLUMNS, RETAIL_SPEC, CleanSpec, FieldRule, clean_table, retail_spec

__all__ = ["CLEAN_COLUMNS", "RAW_COLUMNS", "RETAIL_SPEC", "CleanSpec", "FieldRule", "clean_table", "retail_spec"]
