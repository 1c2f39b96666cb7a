"""Read delimited text files in parallel, with support for multiline records.

Each line is a transition between two states, inside and outside quotes: it preserves, toggles or
sets the state. Transitions compose, so each file block reduces to a single transition, and a prefix
scan over the blocks gives each block's initial state.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from matinee.storage.scratch import materialize

_BLOCK_KEYS = ["file", "block"]


def read_records(
    spark: SparkSession, paths: str | Sequence[str], separator: str
) -> tuple[list[str], DataFrame]:
    """Return up to two distinct header lines and every non-empty `record`, including headers.

    Records end at any LF or CRLF outside quotes, and quoted text is preserved. A quote only opens a
    quoted field at the start of that field. Only blocks with multiline records are shuffled.
    """
    lines = spark.read.text(paths, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        *_quote_state_transition(F.col("value"), separator),
    )
    blocks = materialize(_blocks(lines))
    headers = (
        blocks.filter(F.col("block") == 0)
        .select(_strip_line_ending("first_line"))
        .distinct()
    )

    multiline_blocks = blocks.filter("is_tangled").drop("first_line")
    records = lines.select("value")
    if not multiline_blocks.isEmpty():
        single_line_df = lines.join(multiline_blocks, _BLOCK_KEYS, "left_anti").select(
            "value"
        )
        records = single_line_df.union(
            _assemble_records(lines.join(multiline_blocks, _BLOCK_KEYS))
        )
    records = records.select(_strip_line_ending("value").alias("record")).filter(
        F.col("record") != ""
    )
    return [header for (header,) in headers.take(2)], records


def _quote_state_transition(line: Column, separator: str) -> list[Column]:
    """Return whether the line ends in quotes, starting outside (`opens`) or inside (`stays`)."""
    escaped_sep = re.escape(separator)
    quoted = r'"(?:[^"]++|"")*+'
    unclosed_pattern = (
        rf'\A(?:(?:{quoted}"|(?!"))[^{escaped_sep}]*+{escaped_sep})*+{quoted}\z'
    )
    has_quote = line.contains('"')
    return [
        (has_quote & line.rlike(unclosed_pattern)).alias("opens"),
        (~has_quote | F.concat(F.lit('"'), line).rlike(unclosed_pattern)).alias(
            "stays"
        ),
    ]


def _with_previous_quote_state(
    df: DataFrame, window: WindowSpec, output_col: str
) -> DataFrame:
    """Add the quote state before each row: the last state set, with all later toggles applied."""
    is_toggle = F.col("opens") & ~F.col("stays")
    is_set = F.col("opens") == F.col("stays")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    base = F.last(
        F.when(is_set, F.col("opens").cast("int") + F.col("n_flips")), ignorenulls=True
    )
    in_quotes = (F.zeroifnull(base.over(preceding)) + F.col("n_flips")) % 2 == 1
    return df.withColumn("n_flips", F.count_if(is_toggle).over(preceding)).withColumn(
        output_col, in_quotes
    )


def _blocks(lines: DataFrame) -> DataFrame:
    opens, stays = F.col("opens"), F.col("stays")
    block_stats = lines.groupBy(*_BLOCK_KEYS).agg(
        F.max(F.when(opens == stays, 2 * F.col("line") + opens.cast("int"))).alias(
            "last_set"
        ),
        F.collect_list(F.when(opens & ~stays, 2 * F.col("line"))).alias("flips"),
        F.bool_or(opens).alias("any_opens"),
        F.bool_and(stays).alias("all_stay"),
        F.min_by("value", "line").alias("first_line"),
    )
    n_toggles = F.size(
        F.filter("flips", lambda pos: pos > F.coalesce("last_set", F.lit(-1)))
    )
    transitions = block_stats.withColumns(
        {
            name: (F.coalesce("last_set", F.lit(state)) + n_toggles) % 2 == 1
            for state, name in enumerate(("opens", "stays"))
        }
    )
    file_window = Window.partitionBy("file").orderBy("block")
    starts_in_quotes = F.col("entered_inside")
    has_record_boundary = ~(starts_in_quotes & F.col("all_stay"))
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return _with_previous_quote_state(
        transitions, file_window, "entered_inside"
    ).select(
        *_BLOCK_KEYS,
        "first_line",
        starts_in_quotes,
        (starts_in_quotes | F.col("any_opens")).alias("is_tangled"),
        F.count_if(has_record_boundary).over(preceding).alias("n_breaks"),
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into records within each block, then merge records that span blocks."""

    def concat_values(order_col: str) -> Column:
        parts = F.sort_array(F.collect_list(F.struct(order_col, "value")))
        return F.array_join(parts["value"], "\n").alias("value")

    def apply_transition(in_quotes: Column) -> Column:
        return F.when(in_quotes, F.col("stays")).otherwise(F.col("opens"))

    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line")
    seed_state = F.when(
        F.row_number().over(block_window) == 1,
        apply_transition(F.col("entered_inside")),
    )
    lines = lines.withColumns(
        {name: F.coalesce(seed_state, name) for name in ("opens", "stays")}
    )
    parts = (
        _with_previous_quote_state(lines, block_window, "inside")
        .withColumn("part", F.count_if(~F.col("inside")).over(block_window))
        .groupBy(*_BLOCK_KEYS, "entered_inside", "n_breaks", "part")
        .agg(
            concat_values("line"),
            F.bool_and(apply_transition(F.col("inside"))).alias("goes_on"),
        )
    )
    is_continuation = F.col("entered_inside") & (F.col("part") == 1)
    cross_block_key = F.when(is_continuation, F.col("n_breaks")).when(
        F.col("goes_on"), F.col("n_breaks") + 1
    )
    in_block_key = F.when(cross_block_key.isNull(), F.struct("block", "part"))
    return (
        parts.groupBy("file", cross_block_key, in_block_key)
        .agg(concat_values("block"))
        .select("value")
    )


def _strip_line_ending(col_name: str) -> Column:
    line = F.col(col_name)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
