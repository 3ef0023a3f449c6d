"""Formatting conversations as training windows within a token budget, in SQL functions.

Prefix sums of the turns' tokens cut a conversation into windows of whole turns. Every window starts
with the conversation's system turn and repeats a little history. Repeated turns are context only, so
each assistant text is under the loss mask exactly once.

A long conversation is worked on in blocks of turns, by many tasks. Its windows cross the blocks' edges
and are the same as if it had been cut in one pass.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import settle
from touchline.operators.ordered import number_rows_in_slices

SYSTEM, ASSISTANT = "system", "assistant"
_MARKER_TOKENS = 3
_TURN_BOUNDS = ((0, "begin"), (1, "end"))


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening``, role, ``separator``, text, ``closing``.

    Inside roles and texts, these and the ``reserved`` control strings get a backslash after their first
    character. Those that already have some get one more, so nothing else changes and it can be undone.
    """

    opening: str = "<s>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        tails = [control[1:] for control in self._controls]
        if not all(tails) or {"\\", *(control[0] for control in self._controls)} & set(
            "".join(tails)
        ):
            raise ValueError(
                "Control strings need two characters, and a first one that occurs inside none of them."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def _pattern(self, backslash: str) -> str:
        starts = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls
        )
        return f"({'|'.join(starts)}){backslash}"

    def escape(self, text: Column) -> Column:
        """The text with no control string left in it."""
        return F.regexp_replace(text, self._pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """The text as it was before ``escape``."""
        return F.regexp_replace(text, self._pattern(r"\\"), "$1")

    def parse(self, text: Column) -> Column:
        """The turns of a formatted text, as (``role``, ``text``)."""

        def turn(written: Column) -> Column:
            role, said = (
                self.unescape(F.substring_index(written, self.separator, side))
                for side in (1, -1)
            )
            return F.struct(role.alias("role"), said.alias("text"))

        pattern = f"(?s){re.escape(self.opening)}(.*?){re.escape(self.closing)}"
        return F.transform(F.regexp_extract_all(text, F.lit(pattern)), turn)


@dataclass(frozen=True)
class WindowBudget:
    """The ``tokens`` of a window, and how many turns and tokens of history it may repeat."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384

    def __post_init__(self):
        if self.tokens < 1 or self.history_turns < 0:
            raise ValueError(
                "A window needs room for a token, and cannot repeat fewer than no turns."
            )

    @property
    def block_turns(self) -> int:
        """More turns than any window can add or repeat, since each has its markers."""
        return max(self.tokens // _MARKER_TOKENS + 2, self.history_turns + 1)


def estimate_tokens(text: Column) -> Column:
    """A subword count without a vocabulary: up to six letters, up to three digits, or any other visible sign."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,6}|\p{N}{1,3}|\S"))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """One row per window: ``conv_id``, ``first_turn``, ``repeated_turns``, ``text``, ``loss_spans``, ``n_tokens``.

    The window's first ``repeated_turns`` turns are context; the next one is turn ``first_turn`` of the
    conversation, counted from 1. ``loss_spans`` are the new assistant texts, in code points with the end
    exclusive. A turn counts its role, its text and three markers. No turn is ever cut: one that exceeds the
    budget gets a window of its own, which is marked ``over_budget``.

    Every row is a turn, in order of ``turn`` (null last), then role and text. A null role or text is empty,
    and the rows without a ``conv_id`` form one conversation. Only a first turn is retained as the system turn.
    Other columns are ignored, though ``count_tokens`` may read a column of exact counts instead of the text.
    """
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    tokens = (
        F.greatest(count_tokens(text), F.lit(0))
        + estimate_tokens(role)
        + _MARKER_TOKENS
    ).cast("long")
    rows = turns.select(F.struct("conv_id"), "turn", role, text, tokens).toDF(
        "chat", "turn", "role", "text", "tokens"
    )
    long = settle(
        rows.groupBy("chat")
        .count()
        .filter(F.col("count") > budget.block_turns)
        .select("chat")
    )
    if long.isEmpty():
        blocks = _build_single_blocks(rows, template, budget)
    else:
        blocks = _build_single_blocks(
            rows.join(long, "chat", "left_anti"), template, budget
        ).unionByName(
            _build_chained_blocks(
                rows.join(long, "chat", "left_semi"), template, budget
            )
        )
    spans = blocks.select(
        "chat", "system", "turns", F.inline_outer(_block_windows(budget))
    ).filter(F.col("stop").isNotNull())
    body = F.filter(
        F.slice("turns", F.col("start") + 1, F.col("stop") - F.col("start")),
        lambda turn: ~turn.retained,
    )
    windows = spans.select(
        "chat.conv_id",
        F.col("turns")[F.col("first_new")]["number"].alias("first_turn"),
        F.concat(F.array_compact(F.array("system")), body).alias("turns"),
    )
    return _render_windows(windows).withColumn(
        "over_budget", F.col("n_tokens") > budget.tokens
    )


def parse_new_turns(template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns that a window adds to its conversation, parsed from its text."""
    return F.filter(
        template.parse(F.col("text")), lambda _, index: index >= F.col("repeated_turns")
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """All that lies under a window's loss mask, unescaped."""

    def covered(span: Column) -> Column:
        return template.unescape(
            F.substring("text", span.start + 1, span.end - span.start)
        )

    return F.array_join(F.transform("loss_spans", covered), "")


def _format_turn(turn: Column, number: Column, template: ChatTemplate) -> Column:
    head = F.concat(
        F.lit(template.opening), template.escape(turn.role), F.lit(template.separator)
    )
    return F.struct(
        number.cast("long").alias("number"),
        turn.tokens.alias("tokens"),
        ((number == 1) & (turn.role == SYSTEM)).alias("retained"),
        (turn.role == ASSISTANT).alias("is_reply"),
        F.length(head).alias("head_chars"),
        F.lit(len(template.closing)).alias("tail_chars"),
        F.concat(head, template.escape(turn.text), F.lit(template.closing)).alias(
            "written"
        ),
    )


def _build_single_blocks(
    rows: DataFrame, template: ChatTemplate, budget: WindowBudget
) -> DataFrame:
    """A block holds consecutive ``turns``, and has the windows that open from position ``entry`` up to ``end``.

    A conversation that is known to be short is one block, after a single shuffle.
    """
    in_order = F.sort_array(
        F.collect_list(
            F.struct(F.col("turn").isNull(), "turn", "role", "text", "tokens")
        )
    )
    written = F.transform(
        in_order, lambda turn, index: _format_turn(turn, index + 1, template)
    )
    blocks = rows.groupBy("chat").agg(
        written.alias("turns"), F.count("*").cast("int").alias("end")
    )
    return _with_token_offsets(
        blocks.withColumns({"opening": F.col("turns")[0], "entry": F.lit(0)}), budget
    )


def _build_chained_blocks(
    rows: DataFrame, template: ChatTemplate, budget: WindowBudget
) -> DataFrame:
    """The blocks of conversations of any length, each with the history before it and the next block's turns."""
    numbered = number_rows_in_slices(
        rows, ["chat"], [F.asc_nulls_last("turn"), "role", "text"], "number"
    )
    turn = _format_turn(
        F.struct("role", "text", "tokens"), F.col("number"), template
    ).alias("turn")
    own, led = (
        F.floor((F.col("number") - 1 + ahead) / budget.block_turns)
        for ahead in (0, budget.history_turns)
    )
    block = F.col("block")
    in_order = F.sort_array(F.collect_list("turn")).alias("turns")
    openings = (
        numbered.groupBy("chat")
        .agg(
            F.max(F.when(F.col("number") == 1, turn)).alias("opening"),
            F.max(own).alias("last_block"),
        )
        .select(
            "chat",
            "opening",
            F.explode(F.sequence(F.lit(0), "last_block")).alias("block"),
        )
    )
    blocks = settle(
        numbered.select("chat", "number", turn)
        .withColumn("block", F.explode(F.sequence(own - 1, led)))
        .groupBy("chat", "block")
        .agg(
            in_order,
            *(
                F.count_if(own < block + more).cast("int").alias(name)
                for more, name in _TURN_BOUNDS
            ),
        )
        .join(openings, ["chat", "block"])
        .transform(_with_token_offsets, budget)
    )
    entered = blocks.join(
        _compute_block_carryover(blocks, budget), ["chat", "block"], "left"
    )
    return entered.withColumn("entry", F.col("begin") + F.zeroifnull("overhang")).drop(
        "block", "begin", "overhang"
    )


def _with_token_offsets(blocks: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add the retained ``system`` turn, the ``room`` that it leaves, and the other tokens ``before`` each turn."""
    charged = F.transform(
        "turns", lambda turn: F.when(turn.retained, 0).otherwise(turn.tokens)
    )
    return (
        blocks.withColumn("system", F.when(F.col("opening.retained"), F.col("opening")))
        .withColumns(
            {
                "before": _prefix_sums(charged),
                "room": budget.tokens - F.zeroifnull("system.tokens"),
            }
        )
        .drop("opening")
    )


def _compute_block_carryover(blocks: DataFrame, budget: WindowBudget) -> DataFrame:
    """How many of each block's turns belong to a window that opened in the block before.

    Every block lists the overhang that it leaves for each one that it might receive. Those lists are then
    composed over twice as many blocks in every round.
    """

    def step_back(later: Column, turn: Column) -> Column:
        stop = _window_at(turn, budget).stop
        return F.array_prepend(
            later, F.coalesce(F.get(later, stop - turn - 1), stop - F.col("end"))
        )

    backwards = F.sequence(F.col("end") - 1, "begin", F.lit(-1))
    leaves = F.aggregate(backwards, F.array().cast("array<int>"), step_back).alias(
        "leaves"
    )
    chains = settle(
        blocks.filter(F.size("turns") > F.col("end")).select("chat", "block", leaves)
    )
    reach = 1
    last_block = chains.agg(F.max("block")).first()[0]
    while reach <= last_block:
        earlier = chains.select(
            "chat",
            (F.col("block") + reach).alias("block"),
            F.col("leaves").alias("received"),
        )
        composed = F.coalesce(
            F.transform("received", lambda overhang: F.col("leaves")[overhang]),
            "leaves",
        )
        chains = settle(
            chains.join(earlier, ["chat", "block"], "left")
            .withColumn("leaves", composed)
            .drop("received")
        )
        reach *= 2
    return chains.select(
        "chat",
        (F.col("block") + 1).alias("block"),
        F.col("leaves")[0].alias("overhang"),
    )


def _prefix_sums(values: Column) -> Column:
    """The sum of the values before each position, and lastly of all."""
    start = F.array(F.lit(0)).cast("array<long>")
    return F.aggregate(
        values,
        start,
        lambda sums, value: F.array_append(sums, F.element_at(sums, -1) + value),
    )


def _window_at(turn: Column, budget: WindowBudget) -> Column:
    """The window that opens at a position of a block: history from ``start``, and ``first_new`` up to ``stop``."""
    before, room = F.col("before"), F.col("room")

    def fits(start: Column) -> Column:
        return (before[turn] - before[start] <= budget.history_tokens) & (
            before[turn + 1] - before[start] <= room
        )

    def filled_from(start: Column) -> Column:
        # The first turn that costs anything is taken even if it exceeds the room.
        n_fitting = (
            F.size(F.filter(before, lambda total: total - before[start] <= room)) - 1
        )
        n_needed = F.least(
            F.size(F.filter(before, lambda total: total <= before[turn])),
            F.size(before) - 1,
        )
        return F.struct(
            start.alias("start"),
            turn.alias("first_new"),
            F.greatest(n_fitting, n_needed).alias("stop"),
        )

    earlier = F.sequence(
        turn, F.greatest(turn - budget.history_turns, F.lit(0)), F.lit(-1)
    )
    return F.aggregate(
        earlier,
        turn,
        lambda best, start: F.when(fits(start), start).otherwise(best),
        filled_from,
    )


def _block_windows(budget: WindowBudget) -> Column:
    """A block's windows, each of which opens where the one before it stops."""

    def place(spans: Column, turn: Column) -> Column:
        opens = turn == F.coalesce(F.try_element_at(spans, F.lit(-1)).stop, "entry")
        return F.when(opens, F.array_append(spans, _window_at(turn, budget))).otherwise(
            spans
        )

    no_spans = F.array().cast("array<struct<start int, first_new int, stop int>>")
    return F.aggregate(F.sequence(F.lit(0), F.col("end") - 1), no_spans, place)


def _render_windows(windows: DataFrame) -> DataFrame:
    def loss_span(turn: Column, index: Column) -> Column:
        start = F.col("offsets")[index] + turn.head_chars
        end = F.col("offsets")[index + 1] - turn.tail_chars
        span = F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
        return F.when(turn.is_reply & (turn.number >= F.col("first_turn")), span)

    measured = windows.withColumn(
        "offsets",
        _prefix_sums(F.transform("turns", lambda turn: F.length(turn.written))),
    )
    return measured.select(
        "conv_id",
        "first_turn",
        F.size(F.filter("turns", lambda turn: turn.number < F.col("first_turn"))).alias(
            "repeated_turns"
        ),
        F.array_join("turns.written", "").alias("text"),
        F.array_compact(F.transform("turns", loss_span)).alias("loss_spans"),
        F.aggregate(
            "turns.tokens", F.lit(0).cast("long"), lambda total, more: total + more
        ).alias("n_tokens"),
    )
