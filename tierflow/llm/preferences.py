"""Render chosen and rejected conversations as a shared prompt and two completions with loss masks.

Only built-in DataFrame and SQL functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierflow.functions.sql import exprs, literal

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters that wrap each conversation turn. Defaults to the ChatML format."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Build preference pairs from two tables of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are numbered from 0. ``prompt`` contains the ``prompt_turns`` turns before the sides
    diverge, at the first turn that differs in role or text or exists on only one side. ``chosen``
    and ``rejected`` contain each side's remaining turns, including any that match again later.
    ``chosen_mask`` and ``rejected_mask`` list the character spans to train on, as ``start`` and
    ``end`` offsets into the completion: the text and end marker of the trained role's turns.
    Offsets are computed from lengths, so a marker inside a text can't shift them. A row is
    ``usable`` if both masks are non-empty.

    Each pair has one row per ``part`` of ``turns_per_row`` turn numbers, so no task collects an
    unbounded conversation. Concatenate a column's parts in order to get its full text.

    Identical sides produce empty completions, and a missing side produces an empty prompt and
    completion. A null role defaults to ``unknown``, a null text to the empty string and a null turn
    number to -1. Rows with a null ``conv_id`` are dropped. Each side is deduplicated by turn number,
    keeping the greatest role and text. Texts are never truncated, other columns are ignored, and
    empty input produces empty output.
    """
    messages = _select_messages(chosen, "chosen").unionByName(
        _select_messages(rejected, "rejected"), allowMissingColumns=True
    )
    turns_by_part = (
        messages.groupBy("conv_id", "turn")
        .agg(*exprs(*(f"max({side}) AS {side}" for side in _SIDES)))
        .selectExpr(
            "*", f"turn div {turns_per_row} AS part", "chosen <=> rejected AS agreed"
        )
        .groupBy("conv_id", "part")
    )
    divergence_points = turns_by_part.agg(
        *exprs("min(if(agreed, NULL, turn)) AS fork")
    ).selectExpr("conv_id", "part", "min(fork) OVER (PARTITION BY conv_id) AS fork")
    # Keep one copy of turns that match on both sides, so they are shuffled only once.
    turn_sql = "struct(turn, agreed, chosen, if(agreed, NULL, rejected) AS rejected)"
    parts = turns_by_part.agg(*exprs(f"sort_array(collect_list({turn_sql})) AS turns"))
    pairs = parts.join(divergence_points, ["conv_id", "part"]).selectExpr(
        "conv_id",
        "part",
        "filter(turns, t -> fork IS NULL OR t.turn < fork).chosen AS prompt",
        f"{_messages_from_divergence('t.chosen')} AS chosen",
        f"{_messages_from_divergence('if(t.agreed, t.chosen, t.rejected)')} AS rejected",
    )
    return pairs.selectExpr(
        "conv_id",
        "part",
        "bigint(size(prompt)) AS prompt_turns",
        *(
            f"{_render_messages(column, template)} AS {column}"
            for column in ("prompt", *_SIDES)
        ),
        *(f"{_loss_mask_spans(side, template)} AS {side}_mask" for side in _SIDES),
    ).selectExpr("*", "size(chosen_mask) > 0 AND size(rejected_mask) > 0 AS usable")


def _select_messages(turns: DataFrame, side: str) -> DataFrame:
    fields_sql = (
        "coalesce(string(role), 'unknown') AS role, coalesce(string(text), '') AS text"
    )
    return turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "coalesce(bigint(turn), -1) AS turn",
        f"struct({fields_sql}) AS {side}",
    )


def _messages_from_divergence(message_sql: str) -> str:
    return (
        f"array_compact(transform(turns, t -> if(t.turn >= fork, {message_sql}, NULL)))"
    )


def _render_messages(messages_col: str, template: ChatTemplate) -> str:
    header_sql = (
        f"{literal(template.before_role)}, m.role, {literal(template.after_role)}"
    )
    footer_sql = literal(template.end_of_turn + template.after_turn)
    return f"array_join(transform({messages_col}, m -> concat({header_sql}, m.text, {footer_sql})), '')"


def _loss_mask_spans(messages_col: str, template: ChatTemplate) -> str:
    start_sql = f"done.chars + {len(template.before_role + template.after_role)} + length(m.role)"
    end_sql = f"{start_sql} + length(m.text) + {len(template.end_of_turn)}"
    return f"""aggregate(
        {messages_col},
        struct(0L AS chars, cast(array() AS array<struct<start: long, end: long>>) AS spans),
        (done, m) -> struct(
            {end_sql} + {len(template.after_turn)} AS chars,
            if(
                m.role = {literal(template.trained_role)},
                array_append(done.spans, struct({start_sql} AS start, {end_sql} AS end)),
                done.spans
            ) AS spans
        ),
        done -> done.spans
    )"""
