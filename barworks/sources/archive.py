"""Raw minute-bar archives: headered CSV files read as text, then typed.

File order matters downstream (the fill and the tail follow it), so every
line carries ``seq``, its position across all archive files.  Reading CSV
splits in parallel loses that order, so :func:`read_archive_csv` rebuilds it
from each split's place in its file, with one small aggregate over the splits
instead of a global sort over the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.functions.parsing import epoch_seconds_to_ntz, parse_decimal
from barworks.schemas import PRICE, VALUE_COLUMNS, VOLUME
from barworks.staging import stage

# Columns that describe where a line came from rather than what it measures.
LINE_COLUMNS = ("seq", "src_file", "symbol")


def symbol_from_parent_folder(path: Column) -> Column:
    """The name of the folder holding an archive file, e.g. ``.../ORBX-USD/part_00.csv``."""
    return F.element_at(F.split(path, "/"), -2)


def read_archive_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    symbol_of_file=symbol_from_parent_folder,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read headered archive CSV files as text lines with ``seq``, ``src_file`` and ``symbol``.

    Each file is read by its own header, so files may order their columns differently; a
    column that a file lacks is NULL in its lines.  Every column stays a string.
    ``seq`` numbers lines by file path, then by position inside the file.
    ``symbol_of_file`` maps a file path to its symbol; ``options`` are passed
    to the reader (for example ``recursiveFileLookup``, or ``sep``).
    """
    options = options or {}
    text = spark.read.options(**options).text(list(paths) if not isinstance(paths, str) else paths)
    lines = text.select("value", F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.file_block_start").alias("_block"))
    lines = lines.where(F.trim("value") != "").withColumn("_row_id", F.monotonically_increasing_id())
    # Within one split the row ids are consecutive, so a split's first id and
    # its line count are enough to turn ids into file positions.
    splits = lines.groupBy("src_file", "_block").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines"), F.min_by("value", "_row_id").alias("_first_line")
    )
    # each file's first line is its header; it has no number
    first = F.col("_block") == 0
    before = Window.orderBy("src_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    header = F.first(F.when(first, F.regexp_replace("_first_line", "^\ufeff", "")), ignorenulls=True).over(Window.partitionBy("src_file"))
    splits = splits.select(
        "src_file", "_block", "_first_id", first.cast("int").alias("_headers"), header.alias("_header"),
        F.coalesce(F.sum(F.col("_lines") - first.cast("int")).over(before), F.lit(0)).alias("_base"),
    )
    splits = stage(splits, "archive-splits")
    width = splits.agg(F.max(F.size(F.split("_header", options.get("sep", ","))))).first()[0] or 1
    cells = ", ".join(f"_c{i} string" for i in range(width))

    def values(line: str) -> Column:
        row = F.from_csv(F.col(line), cells, options)
        return F.array(*[row[f"_c{i}"] for i in range(width)])

    splits = stage(splits.withColumn("_names", values("_header")), "archive-headers")
    data_columns = [r["name"] for r in splits.select(F.posexplode("_names").alias("at", "name")).where("name is not null").groupBy("name").agg(F.min("at").alias("at")).orderBy("at", "name").collect()]
    placed = lines.join(splits, ["src_file", "_block"]).where(F.col("_row_id") >= F.col("_first_id") + F.col("_headers"))
    placed = placed.withColumn("_cells", values("value"))
    return placed.select(
        (F.col("_base") + F.col("_row_id") - F.col("_first_id") - F.col("_headers")).cast("long").alias("seq"),
        "src_file",
        symbol_of_file(F.col("src_file")).alias("symbol"),
        *[F.get("_cells", F.array_position("_names", F.lit(c)).cast("int") - 1).alias(c) for c in data_columns],
    )


def parse_bars(lines: DataFrame, keep: Sequence[str] = ("seq", "symbol")) -> DataFrame:
    """Type raw archive lines into bars.

    Missing cells (NULL, blank, NaN in any case) become NULL; ``Timestamp``
    becomes a zone-less UTC time; prices and volume become decimals rounded
    half away from zero to 8 places.  Text that is not a number fails the job.
    A bar column absent from the lines is NULL.  Columns that are neither bar
    columns nor line columns are kept as text after the bar columns, so that
    a later load can reject them by name.
    """
    present = set(lines.columns)
    typed = []
    for name in VALUE_COLUMNS:
        cell = F.col(f"`{name}`") if name in present else F.lit(None).cast("string")
        if name == "Timestamp":
            value = epoch_seconds_to_ntz(cell)
        else:
            value = parse_decimal(cell, VOLUME if name == "Volume" else PRICE, name)
        typed.append(value.alias(name))
    extra = [c for c in lines.columns if c not in VALUE_COLUMNS and c not in LINE_COLUMNS]
    return lines.select(*keep, *typed, *[F.col(f"`{c}`") for c in extra])


def epoch_column(lines: DataFrame) -> DataFrame:
    """``seq`` and the archive's Unix-second text as a zone-less UTC ``ts``."""
    return lines.select("seq", epoch_seconds_to_ntz(F.col("Timestamp")).alias("ts"))

