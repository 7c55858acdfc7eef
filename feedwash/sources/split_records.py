"""Records that a line break inside a quoted field spreads over several landed lines.

Whether a line starts inside a quoted field depends on all lines before it. Each line
either settles that (it ends the same way however it starts), turns it round, or leaves it
as it was. Such effects combine, so a file is cut into blocks of lines: one window combines
the lines of each block, one the blocks of each file, and no task needs a whole file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedwash.functions.csv_line import split_fields, split_tokens, strip_line_ending
from feedwash.plans.spec import RAW_COLUMNS

# A quoted field without its closing quote.
OPEN_FIELD = r'^"[^"]*+(?:""[^"]*+)*+\z'


def _ends_open(line: Column) -> Column:
    return F.element_at(split_tokens(line), -1).rlike(OPEN_FIELD)


def _combined(settled: Column, turns: Column, window: WindowSpec) -> tuple[Column, Column]:
    """The joint effect of a window's rows: the state they settle, if any, and whether they turn it round.

    ``settled`` is the state after a row that settles it, else NULL; ``turns`` is 1 for a
    row that turns the state round (after settling it, for a row that does both).
    """
    total = F.sum(turns).over(window)
    at_settling = F.last(F.when(settled.isNotNull(), F.struct(settled.alias("state"), (total - turns).alias("before"))), True).over(window)
    return at_settling["state"], (total - F.coalesce(at_settling["before"], F.lit(0))) % 2


def _state(start: Column, settled: Column, turned: Column) -> Column:
    return F.coalesce(settled, start, F.lit(False)) != (F.coalesce(turned, F.lit(0)) == 1)


def recover_split_records(lines: DataFrame, columns: Sequence[str] = RAW_COLUMNS, block_lines: int = 100_000) -> DataFrame:
    """The records of a line table that cover two lines or more, with their first and last line.

    A quoted field still open at the end of a line goes on in the next line of the file, or
    ends with the file. The line break becomes one line feed. The header line is left out.
    Copies of a line, equal in file and number, count once.
    """
    data = lines.where("line_no > 1").dropDuplicates(["source_file", "line_no"])
    from_closed, from_open = _ends_open(F.col("line")), _ends_open(F.concat(F.lit('"'), "line"))
    effects = data.select(
        "source_file", "line_no", "line", F.floor(F.col("line_no") / block_lines).alias("block"),
        F.when(from_closed == from_open, from_closed).alias("settled"), F.when(from_closed & ~from_open, 1).otherwise(0).alias("turns"),
    )
    in_block = Window.partitionBy("source_file", "block").orderBy("line_no")
    settled, turned = _combined(F.col("settled"), F.col("turns"), in_block)
    after = effects.select("source_file", "block", "line_no", "line", settled.alias("settled"), turned.alias("turned"))
    blocks = after.groupBy("source_file", "block").agg(F.max_by(F.struct("settled", "turned"), "line_no").alias("effect"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    settled, turned = _combined(F.col("effect.settled"), F.col("effect.turned"), Window.partitionBy("source_file").orderBy("block"))
    blocks = blocks.select("source_file", "block", _state(F.lit(False), settled, turned).alias("open_after"))
    blocks = blocks.select("source_file", "block", F.coalesce(F.last("open_after").over(earlier), F.lit(False)).alias("open_at_start"))
    states = after.join(blocks, ["source_file", "block"]).withColumn("ends_open", _state(F.col("open_at_start"), F.col("settled"), F.col("turned")))
    starts_open = F.coalesce(F.lag("ends_open").over(in_block), F.col("open_at_start"))
    parts = states.withColumn("starts_open", starts_open).where("starts_open or ends_open")
    first_line = F.last(F.when(~F.col("starts_open"), F.col("line_no")), True).over(Window.partitionBy("source_file").orderBy("line_no"))
    records = parts.withColumn("first_line", first_line).groupBy("source_file", "first_line").agg(
        F.max("line_no").alias("last_line"), F.sort_array(F.collect_list(F.struct("line_no", strip_line_ending(F.col("line")).alias("line")))).alias("parts")
    )
    text = F.concat(F.array_join("parts.line", "\n"), F.lit("\r"))  # the line ending that splitting takes off
    fields = records.where("last_line > first_line").select("source_file", "first_line", "last_line", split_fields(text).alias("__f"))
    return fields.select("source_file", "first_line", "last_line", *(F.get("__f", F.lit(i)).alias(c) for i, c in enumerate(columns)))
