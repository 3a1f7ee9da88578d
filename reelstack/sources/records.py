"""CSV records whose quoted fields contain line breaks.

Whether a line starts a record depends on the quotes of all lines before it. A line alone tells
two things: whether it ends inside quotes when it starts outside them, and when it starts inside. Such
pairs can be combined in any grouping, so lines are first combined in blocks, side by side; then a
file's blocks, one small row each; and the result is handed back to the lines. No task reads a
whole file, and a record is gathered only where it has more than one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstack.session import cut_lineage
from reelstack.sources.landing import is_blank
from reelstack.sources.tables import read_table

BLOCK_BITS = 14  # lines in a block, as a power of two

# Possessive patterns: one pass over a line, whatever it holds.
_QUOTED = r'(?:[^"]++|"")*+'  # up to the closing quote
_FIELD = rf'(?:"{_QUOTED}"[^,]*+|[^",][^,]*+|)'
_LAST_OPEN = rf'(?:{_FIELD},)*+"{_QUOTED}\z'  # whole fields, then one that does not close


def ends_open(line: Column, starts_open: bool) -> Column:
    """Whether a line ends inside quotes."""
    if starts_open:
        return line.rlike(rf'\A{_QUOTED}(?:"[^,]*+,{_LAST_OPEN}|\z)')
    return line.rlike(rf"\A{_LAST_OPEN}")


def _combined(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Replace ``outside`` and ``inside`` by what all rows of ``keys`` up to each row lead to together.

    A row either keeps the state, swaps it or sets it. So the state is the one set last, swapped as
    often as there were swaps since.
    """
    so_far = Window.partitionBy(*keys).orderBy(order)
    rows = rows.withColumn("_swaps", F.sum((F.col("outside") & ~F.col("inside")).cast("int")).over(so_far))
    setting = F.when(F.col("outside") == F.col("inside"), F.struct(F.col("outside").alias("to"), "_swaps"))
    rows = rows.withColumn("_set", F.last(setting, ignorenulls=True).over(so_far))
    swapped = (F.col("_swaps") - F.coalesce("_set._swaps", F.lit(0))) % 2 == 1
    ends = {c: F.coalesce("_set.to", F.lit(c == "inside")) != swapped for c in ("outside", "inside")}
    return rows.withColumns(ends).drop("_swaps", "_set")


def split_fields(record: Column) -> Column:
    """The values of a record, unquoted. Text after a closing quote stays in its field."""
    raw = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(rf'("{_QUOTED}"[^,]*+|[^,]*+),'), F.lit(1))

    def value(field: Column) -> Column:
        quoted = F.regexp_extract(field, rf'\A"({_QUOTED})"', 1)
        rest = F.substring(field, F.length(quoted) + 3, F.length(field))
        return F.when(field.startswith('"'), F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest)).otherwise(field)

    return F.transform(raw, value)


def multiline_records(lines: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """One row per record of each file, header included: its number, first and last line, and fields.

    Lines of white space outside quotes give no record. A file that ends inside quotes is broken: it
    gives one row with ``record_no`` 0, the line where the open record starts, and no fields.
    ``block_bits`` changes the cost only.
    """
    block = ["file_name", "block"]
    text = lines.select("file_name", "line_no", "line", F.shiftright("line_no", block_bits).alias("block"))
    text = text.withColumns({"outside": ends_open(F.col("line"), False), "inside": ends_open(F.col("line"), True)})
    text = text.withColumn("opens", F.col("outside"))
    text = cut_lineage(_combined(text, block, "line_no"))

    ends = text.groupBy(*block).agg(F.max_by(F.struct("outside", "inside"), "line_no").alias("end"))
    in_file = Window.partitionBy("file_name").orderBy("block")
    ends = _combined(ends.select(*block, "end.*"), ["file_name"], "block")
    broken = F.last("outside").over(in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    entered = ends.select(*block, F.coalesce(F.lag("outside").over(in_file), F.lit(False)).alias("entered"), broken.alias("broken"))

    # A line goes on with a record when the lines before it end inside quotes.
    in_block = Window.partitionBy(*block).orderBy("line_no")
    before = F.when(F.col("entered"), F.lag("inside").over(in_block)).otherwise(F.lag("outside").over(in_block))
    rows = text.join(entered, block).withColumn("goes_on", F.coalesce(before, "entered"))
    rows = rows.where(F.col("goes_on") | ~is_blank(F.col("line")))
    rows = rows.select(*block, "line_no", "line", "broken", "goes_on", "opens")
    starts = F.when(~F.col("goes_on"), F.col("line_no"))
    counts = rows.groupBy(*block).agg(F.count(starts).alias("n"), F.max(starts).alias("last_start"), F.first("broken").alias("broken"))
    counts = cut_lineage(counts)
    offsets = counts.select(*block, (F.sum("n").over(in_file) - F.col("n")).alias("offset"))
    number = F.col("offset") + F.count(starts).over(in_block)
    rows = rows.where(~F.col("broken")).join(offsets, block).withColumn("record_no", number)

    alone = ~F.col("goes_on") & ~F.col("opens")
    single = rows.where(alone).select(
        "file_name", "record_no", F.col("line_no").alias("first_line"), F.col("line_no").alias("last_line"), F.col("line").alias("text"))
    pieces = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    joined = rows.where(~alone).groupBy("file_name", "record_no").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"), F.array_join(pieces["line"], "\n").alias("text"))
    whole = single.unionByName(joined).select(
        "file_name", "record_no", "first_line", "last_line", split_fields(F.col("text")).alias("fields"))
    open_files = counts.where("broken").groupBy("file_name").agg(F.max("last_start").alias("first_line")).select(
        "file_name", F.lit(0).cast("bigint").alias("record_no"), "first_line",
        F.lit(None).cast("bigint").alias("last_line"), F.lit(None).cast("array<string>").alias("fields"))
    return whole.unionByName(open_files)


def landing_multiline_records_query(spark: SparkSession, folder: str) -> DataFrame:
    return multiline_records(read_table(spark, folder, "landing_lines"))
