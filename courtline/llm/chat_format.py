"""Rendering conversations as training windows that fit a token budget, in SQL functions alone.

A turn is written as ``<turn role>text</turn>`` and a line break. Inside roles and texts the
characters ``&``, ``<`` and ``>`` are written as in XML, so no text can open or close a turn.

Prefix sums of the turns' tokens choose the windows. They also cut a conversation into sections
of a few windows each, which are packed independently, so no row or task has to hold a huge one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    format_string,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from courtline.functions.conditions import to_indicator
from courtline.llm.frames import AliasedInput, bind
from courtline.operators.series import SeriesSpec, SlicePlan, plan_slices

SYSTEM, ASSISTANT = "system", "assistant"
MARKER_TOKENS = 4

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_OPENING, _CLOSING = "<turn %s>", "</turn>\n"
_TURN_PATTERN = r"<turn ([^>]*)>([^<]*)</turn>\n"
_WINDOWS_PER_SECTION = 16
_TURN_ORDER = ("unnumbered", "turn", "role", "sort_text", "text_length", "text_hash")


def estimate_tokens(text: Column) -> Column:
    """Count as subword tokenizers roughly do: a token per four letters, three digits or other visible character."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def escape(text: Column) -> Column:
    for plain, escaped in _ESCAPES:
        text = replace(text, lit(plain), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = replace(text, lit(escaped), lit(plain))
    return text


def _prepare_turns(
    conversations: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    source = AliasedInput(conversations)
    text = source.text()
    return source.rows.select(
        source["conv_id"].alias("conv_id"),
        source["turn"].isNull().alias("unnumbered"),
        coalesce(source["turn"].cast("long"), lit(0)).alias("turn"),
        source.text("role").alias("role"),
        substring(text, 1, 64).alias("sort_text"),
        length(text).alias("text_length"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        (count_tokens(text) + MARKER_TOKENS).cast("long").alias("tokens"),
    )


def _group_into_sections(
    turns: DataFrame, slices: SlicePlan, section_tokens: int, history_tokens: int
) -> DataFrame:
    """Gather ``turns`` by where they start. A section also borrows those that may be its first window's history."""
    sums = {
        "number": lit(1),
        "end": col("tokens"),
        "systems": to_indicator(col("role") == SYSTEM),
    }
    placed = slices.scan(turns, running=sums).withColumn(
        "start", col("end") - col("tokens")
    )
    own, last = (
        expr(f"(start + {ahead}) div {section_tokens}") for ahead in (0, history_tokens)
    )
    turn = struct(
        "number",
        "start",
        "end",
        (col("section") != own).alias("borrowed"),
        (col("systems") > sums["systems"]).alias("after_system"),
        "role",
        "text",
    )
    return (
        placed.withColumn("section", explode(sequence(own, last)))
        .groupBy("conv_id", "section")
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )


def _with_system_turn(
    sections: DataFrame, turns: DataFrame, slices: SlicePlan
) -> DataFrame:
    """Give each section its conversation's first ``system`` turn.

    Unless a conversation was too long for one task, its sections lie together and hand the turn
    on without a shuffle. Otherwise they fetch it by a join, which can be split.
    """
    if slices.cuts:
        systems = (
            turns.filter(col("role") == SYSTEM)
            .groupBy(col("conv_id").alias("system_of"))
            .agg(F.min(struct(*_TURN_ORDER, "text", "tokens")).alias("system"))
        )
        return sections.join(
            systems, col("conv_id").eqNullSafe(col("system_of")), "left"
        )
    own = transform(
        F.filter("turns", lambda turn: turn.role == SYSTEM),
        lambda turn: turn.withField("tokens", turn.end - turn.start),
    )
    so_far = Window.partitionBy("conv_id").orderBy("section")
    return sections.withColumn(
        "system", first(get(own, 0), ignorenulls=True).over(so_far)
    )


def _pack_window_spans(
    turns: Column, system_tokens: Column, budget: int, history_tokens: int
) -> Column:
    """Pack greedily. A span has its history from token ``start``, and its own turns from ``fresh`` to ``limit``."""

    def opened_by(turn: Column) -> Column:
        room = budget - when(turn.after_system, system_tokens).otherwise(0)
        earliest = greatest(turn.start - history_tokens, turn.end - room)
        usable = F.filter(
            turns,
            lambda other: (other.start >= earliest)
            & (other.after_system == turn.after_system),
        )
        return bind(
            least(get(usable, 0).start, turn.start),
            lambda start: struct(
                turn.number.alias("number"),
                turn.after_system.alias("after_system"),
                start.alias("start"),
                turn.start.alias("fresh"),
                greatest(start + room, turn.end).alias("limit"),
            ),
        )

    def extend(spans: Column, turn: Column) -> Column:
        is_covered = turn.borrowed | (
            turn.end <= try_element_at(spans, lit(-1))["limit"]
        )
        return when(is_covered, spans).otherwise(concat(spans, array(opened_by(turn))))

    no_spans = array().cast(
        "array<struct<number:long,after_system:boolean,start:long,fresh:long,limit:long>>"
    )
    return aggregate(turns, no_spans, extend)


def _window_parts(turns: Column, span: Column, system: Column) -> Column:
    """List the turns that a window shows, escaped, and tell which of them an earlier window has shown."""

    def part(turn: Column, tokens: Column, repeated: Column) -> Column:
        role = escape(turn.role).alias("role")
        text = escape(turn.text).alias("text")
        return struct(role, text, tokens.alias("tokens"), repeated.alias("repeated"))

    inside = F.filter(
        turns, lambda turn: (turn.start >= span.start) & (turn.end <= span["limit"])
    )
    parts = transform(
        inside, lambda turn: part(turn, turn.end - turn.start, turn.start < span.fresh)
    )
    system_again = array(part(system, system.tokens, lit(True)))
    return when(span.after_system, concat(system_again, parts)).otherwise(parts)


def _loss_spans(parts: Column) -> Column:
    def advance(state: Column, part: Column) -> Column:
        start = state.offset + length(format_string(_OPENING, part.role))
        end = start + length(part.text)
        with_target = concat(
            state.spans, array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when((part.role == ASSISTANT) & ~part.repeated, with_target).otherwise(
            state.spans
        )
        return struct((end + len(_CLOSING)).alias("offset"), spans.alias("spans"))

    nothing = struct(
        lit(0).alias("offset"),
        array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return aggregate(parts, nothing, advance).spans


def format_conversations(
    conversations: DataFrame,
    budget: int = 1024,
    history_tokens: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window of whole turns.

    Every turn is new in exactly one window. A later window first repeats the conversation's first
    system turn and up to ``history_tokens`` of the turns just before its own. Columns:

    - ``conv_id``, and ``first_turn``, the place from 1 of the window's first new turn;
    - ``text`` and ``n_tokens``; ``over_budget`` is true if the system turn and a single new turn
      already exceed the ``budget``, as turns are never cut or dropped;
    - ``n_repeated``, how many of the leading turns are repeats;
    - ``loss_spans``, the half-open code point ranges, from 0, of the new assistant texts.

    A null text or role is empty, rows without ``conv_id`` form one conversation, and rows without
    ``turn`` come last. Rows with the same ``turn`` are all kept, in an order fixed by role and
    text. Other columns are ignored, and an empty table has no windows.
    """
    if not 0 <= history_tokens < budget:
        raise ValueError("history_tokens must be at least 0 and less than the budget.")
    turns = _prepare_turns(conversations, count_tokens)
    slices = plan_slices(turns, SeriesSpec(_TURN_ORDER, "conv_id"))
    sections = _group_into_sections(
        turns, slices, budget * _WINDOWS_PER_SECTION, history_tokens
    )
    parts = col("parts")
    rendered = transform(
        parts,
        lambda part: concat(
            format_string(_OPENING, part.role), part.text, lit(_CLOSING)
        ),
    )
    return (
        _with_system_turn(sections, turns, slices)
        .withColumn(
            "span",
            explode(
                _pack_window_spans(
                    col("turns"), col("system.tokens"), budget, history_tokens
                )
            ),
        )
        .withColumn("parts", _window_parts(col("turns"), col("span"), col("system")))
        .select(
            "conv_id",
            col("span.number").alias("first_turn"),
            array_join(rendered, "").alias("text"),
            aggregate(
                parts, lit(0).cast("long"), lambda total, part: total + part.tokens
            ).alias("n_tokens"),
            size(F.filter(parts, lambda part: part.repeated)).alias("n_repeated"),
            _loss_spans(parts).alias("loss_spans"),
        )
        .withColumn("over_budget", col("n_tokens") > budget)
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Read each window's text back: add its new ``turns`` and the ``loss_text`` under its mask, unescaped."""
    text = col("text")
    roles, texts = (
        regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    shown = zip_with(
        roles,
        texts,
        lambda role, said: struct(
            unescape(role).alias("role"), unescape(said).alias("text")
        ),
    )
    masked = transform(
        "loss_spans",
        lambda span: unescape(substring(text, span.start + 1, span.end - span.start)),
    )
    return windows.withColumns(
        {
            "turns": F.filter(shown, lambda _, place: place >= col("n_repeated")),
            "loss_text": array_join(masked, ""),
        }
    )


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Summarize what the windows of each conversation say, to audit them against their source.

    A SHA-256 digest cannot be computed in parts, so unlike the formatting, this audit needs each
    conversation's text to fit in one row.
    """
    transcript = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )

    def digest(piece: Column) -> Column:
        in_order = sort_array(collect_list(struct("first_turn", piece.alias("piece"))))
        return sha2(array_join(in_order.piece, ""), 256)

    return (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            digest(array_join(transcript, "")).alias("turns_sha256"),
            F.sum(length("loss_text")).alias("loss_chars"),
            digest(col("loss_text")).alias("loss_sha256"),
            F.sum(length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
            count_if("over_budget").alias("n_over_budget"),
        )
    )
