"""Format conversations as training windows within a token budget."""

import bisect
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.llm.tasks import limit_arrow_batches, share, split_batches
from matinee.llm.tokenizer import ByteBpe
from matinee.operators.joins import skew_join
from matinee.operators.ranking import first_per_group, top_k
from matinee.storage.scratch import materialize_with_count, materialize_with_cleanup

SYSTEM, ASSISTANT = "system", "assistant"
SEGMENT_TURNS = 1024
WINDOWS_PER_BATCH = 256

WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "window": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "n_repeated": pa.int32(),
        "n_tokens": pa.int64(),
    }
)


class ChatTemplate:
    """Renders a turn as `### role:`, a newline, the text, `</turn>` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each control string. This prevents turn injection and is reversed by `parse`.
    """

    OPEN, BODY, CLOSE = "### ", ":\n", "</turn>\n"

    def __init__(self, reserved: Iterable[str] = ()):
        control_strings = [self.OPEN.strip(), self.CLOSE.strip(), *reserved]
        self._in_text = self._first_characters(control_strings)
        self._in_role = self._first_characters([*control_strings, self.BODY])

    def render(self, role: str, text: str) -> str:
        role = self._in_role.sub(r"\g<0>\\", role)
        text = self._in_text.sub(r"\g<0>\\", text)
        return f"{self.OPEN}{role}{self.BODY}{text}{self.CLOSE}"

    @classmethod
    def text_span(cls, rendered: str) -> tuple[int, int]:
        """Return the start and end offsets of the escaped text in a rendered turn."""
        return rendered.index(cls.BODY) + len(cls.BODY), len(rendered) - len(cls.CLOSE)

    @classmethod
    def parse(cls, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into `(role, text)` pairs."""
        turns = (
            turn.removeprefix(cls.OPEN) for turn in formatted.split(cls.CLOSE)[:-1]
        )
        return [tuple(map(cls.unescape, turn.split(cls.BODY, 1))) for turn in turns]

    @staticmethod
    def unescape(escaped: str) -> str:
        return re.sub(r"(?s)\\(.?)", r"\1", escaped)

    @staticmethod
    def _first_characters(control_strings: list[str]) -> re.Pattern:
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})"
            for text in ["\\", *control_strings]
        )
        return re.compile("|".join(patterns))


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total tokens and on the turns and tokens it repeats as history."""

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256

    def spans(
        self, token_counts: Sequence[int], first: int, reserved: int
    ) -> Iterator[tuple]:
        """Yield `(history_start, start, end)` for windows covering the turns from index `first`.

        Each window repeats the turns from `history_start` and adds at least the turn at `start`.
        `reserved` tokens are set aside for the system turn.
        """
        prefix_sums = [0, *itertools.accumulate(token_counts)]
        capacity = self.max_tokens - reserved
        start = first
        while start < len(token_counts):
            history_budget = min(self.history_tokens, capacity - token_counts[start])
            earliest = max(0, start - self.history_turns)
            history_start = bisect.bisect_left(
                prefix_sums, prefix_sums[start] - history_budget, earliest, start
            )
            end = max(
                start + 1,
                bisect.bisect_right(prefix_sums, prefix_sums[history_start] + capacity)
                - 1,
            )
            yield history_start, start, end
            start = end


class _RenderedTurn(NamedTuple):
    conv_id: int | None
    segment: int
    part: str
    role: str
    rendered: str
    n_tokens: int


def chat_windows(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    budget: WindowBudget | None = None,
) -> DataFrame:
    """Build training windows (`WINDOW_SCHEMA`) from `(conv_id, turn, role, text)` rows.

    Each segment's windows are contiguous and ordered within a single partition.

    Windows contain whole turns. Every window after the first starts with `n_repeated` previously
    emitted turns: the initial system turn, if any, and recent history. `loss_spans` gives the code
    point offsets of the remaining assistant texts, so each is a training target exactly once. An
    oversized turn is not truncated: it gets a window with no history and `n_tokens` over budget.

    Turns are ordered by `turn` (nulls last), then by role and text; duplicate rows are kept as
    separate turns. Null roles and texts are treated as empty, and rows with a null `conv_id` form
    one conversation. Extra columns are ignored, and empty input produces empty output.
    """
    budget = budget or WindowBudget()
    limit_arrow_batches(turns.sparkSession)
    tokenizer = share(turns.sparkSession, ByteBpe(tokenizer_path))
    turns = turns.select(
        _conversation_key(),
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    return (
        _split_into_segments(turns, budget.history_turns)
        .select("conversation.conv_id", "segment", "part", "turn", "role", "text")
        .repartition("conv_id", "segment")
        .sortWithinPartitions(
            "conv_id", "segment", "turn", "role", "text", F.desc("part")
        )
        .mapInArrow(
            partial(_format_batches, tokenizer, budget),
            from_arrow_schema(WINDOW_SCHEMA),
        )
    )


def split_by_conversation_length(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split turns into conversations guaranteed to fit in one segment and all others."""
    keyed_turns = turns.select(_conversation_key(), "conv_id", "turn", "role", "text")
    turn_counts = (
        keyed_turns.groupBy("conversation")
        .count()
        .where(F.col("count") > SEGMENT_TURNS)
    )
    long_conversations = materialize_with_cleanup(
        turns.sparkSession, lambda: turn_counts.select("conversation")
    )
    return (
        skew_join(keyed_turns, long_conversations, "conversation", "left_anti").drop(
            "conversation"
        ),
        skew_join(keyed_turns, long_conversations, "conversation", "left_semi").drop(
            "conversation"
        ),
    )


def _conversation_key() -> Column:
    """Wrap `conv_id` in a struct to make a null-safe join key."""
    return F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias(
        "conversation"
    )


def _split_into_segments(turns: DataFrame, history_turns: int) -> DataFrame:
    """Split long conversations into segments of about `SEGMENT_TURNS` for parallel formatting.

    In addition to its `own` turns, each segment after the first gets a copy of the `system` turn
    and the preceding `history` turns.
    """
    turns = turns.withColumn("range", F.floor(F.col("turn") / SEGMENT_TURNS))
    window_spec = Window.partitionBy("conversation").orderBy("range")
    bucket_id = F.floor(
        (F.sum("count").over(window_spec) - F.col("count")) / SEGMENT_TURNS
    )
    segment = (
        F.dense_rank().over(Window.partitionBy("conversation").orderBy("share")) - 1
    )
    overflow_ranges, n_overflow_ranges = materialize_with_count(
        turns.groupBy("conversation", "range")
        .count()
        .withColumn("share", bucket_id)
        .select("conversation", "range", segment.cast("long").alias("segment"))
        .where(F.col("segment") > 0)
    )
    segmented = turns.join(overflow_ranges, ["conversation", "range"], "left").fillna(
        {"segment": 0}
    )
    segmented = segmented.withColumn("part", F.lit("own"))
    if not n_overflow_ranges:
        return segmented

    sort_cols = ["turn", "role", "text"]
    last_segments = overflow_ranges.groupBy("conversation").agg(
        F.max("segment").alias("last")
    )
    multi_segment_turns = skew_join(
        segmented, last_segments, "conversation", keys_from=turns
    )
    system_rows = (
        first_per_group(multi_segment_turns, ["conversation"], sort_cols)
        .where(F.col("role") == SYSTEM)
        .withColumn("segment", F.explode(F.sequence(F.lit(1), "last")))
        .withColumn("part", F.lit("system"))
    )
    history_rows = (
        top_k(
            multi_segment_turns,
            ["conversation", "segment"],
            list(map(F.desc, sort_cols)),
            history_turns,
        )
        .where(F.col("segment") < F.col("last"))
        .withColumns({"segment": F.col("segment") + 1, "part": F.lit("history")})
    )
    return segmented.union(system_rows.select(segmented.columns)).union(
        history_rows.select(segmented.columns)
    )


def _format_batches(
    tokenizer: Broadcast, budget: WindowBudget, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segments = itertools.groupby(
        _render_turns(tokenizer.value, batches), lambda turn: turn[:2]
    )
    windows = (
        {"conv_id": conv_id, "segment": segment, "window": window_index, **window}
        for (conv_id, segment), turns in segments
        for window_index, window in enumerate(_iter_windows(turns, budget))
    )
    for batch in itertools.batched(windows, WINDOWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch), WINDOW_SCHEMA)


def _render_turns(
    tokenizer: ByteBpe, batches: Iterator[pa.RecordBatch]
) -> Iterator[_RenderedTurn]:
    template = ChatTemplate(tokenizer.special_strings)
    for batch in split_batches(batches):
        columns = batch.to_pydict()
        rendered = list(map(template.render, columns["role"], columns["text"]))
        n_tokens = tokenizer.count_pieces(pa.array(rendered)).tolist()
        yield from map(
            _RenderedTurn,
            *(columns[name] for name in _RenderedTurn._fields[:4]),
            rendered,
            n_tokens,
        )


def _iter_windows(
    turns: Iterator[_RenderedTurn], budget: WindowBudget
) -> Iterator[dict]:
    """Yield a segment's windows, reading turns in batches of `SEGMENT_TURNS` to bound memory."""
    first_turn = next(turns)
    has_system = first_turn.part == "system" or (
        first_turn.segment == 0 and first_turn.role == SYSTEM
    )
    system_turns, turns = (
        ([first_turn], turns)
        if has_system
        else ([], itertools.chain([first_turn], turns))
    )
    reserved, system_emitted, buffer = (
        has_system * first_turn.n_tokens,
        first_turn.segment > 0,
        [],
    )

    for batch in itertools.batched(turns, SEGMENT_TURNS):
        buffer = [*buffer[max(0, len(buffer) - budget.history_turns) :], *batch]
        first_new = len(buffer) - sum(turn.part == "own" for turn in batch)
        for history_start, start, end in budget.spans(
            [turn.n_tokens for turn in buffer], first_new, reserved
        ):
            yield _build_window(
                system_turns + buffer[history_start:end],
                system_emitted * len(system_turns) + start - history_start,
            )
            system_emitted = True
    if not system_emitted:
        yield _build_window(system_turns, 0)


def _build_window(turns: list[_RenderedTurn], n_repeated: int) -> dict:
    offsets = itertools.accumulate((len(turn.rendered) for turn in turns), initial=0)
    new_turns = itertools.islice(zip(offsets, turns, strict=False), n_repeated, None)
    return {
        "text": "".join(turn.rendered for turn in turns),
        "loss_spans": [
            tuple(offset + bound for bound in ChatTemplate.text_span(turn.rendered))
            for offset, turn in new_turns
            if turn.role == ASSISTANT
        ],
        "n_repeated": n_repeated,
        "n_tokens": sum(turn.n_tokens for turn in turns),
    }
