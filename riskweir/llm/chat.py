"""Format conversations as training windows that fit a token budget. Uses built-in Spark functions only.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. To prevent marker
injection, backslashes in roles and texts are doubled and a backslash is inserted in the middle of every ``<|``.

Windows are assigned from prefix sums of the token counts. This avoids a sequential scan of each conversation, so a
conversation of any length can be distributed across tasks. Conversations that fit the budget skip the prefix sums,
and their texts are shuffled only once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweir.llm.columns import or_empty, word_count
from riskweir.llm.joins import join_lookup, join_skewed_groups, stage_rows
from riskweir.operators.running import min_aggregate, with_running_aggregates, total

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Per-turn overhead: two markers, the role and two newlines.
TEMPLATE_TOKENS = 5

_TEXT_ESCAPES = (("\\", "\\\\"), ("<|", "<\\|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "<\\n"))


def format_chats(
    turns: DataFrame,
    *,
    budget: int = 2048,
    history_tokens: int = 256,
    history_turns: int = 4,
    learn_turn_end: bool = False,
    count_tokens: Callable[[Column], Column] = word_count,
) -> DataFrame:
    """Split conversations, given as rows of ``conv_id``, ``turn``, ``role`` and ``text``, into windows of whole turns.

    Every turn is new in exactly one window. Each later window starts with the conversation's opening system turn, if
    any, and repeats as many of the last ``history_turns`` turns as fit. ``history_tokens`` of the budget are reserved
    for this history and for a turn that crosses the window boundary. A window exceeds the budget only if the system
    turn plus a single other turn already does.

    Each window has ``conv_id``, ``first_turn`` (the zero-based position of its first new turn), ``n_repeated`` (the
    number of context turns before it), ``n_tokens``, ``is_whole`` (the conversation fits the budget), ``text`` and
    ``loss_spans``. Loss spans are half-open code point ranges that cover the texts of the new assistant turns,
    including their end markers if ``learn_turn_end`` is set.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn
    numbers sort last. Turns with the same number are all kept, ordered by the MD5 of role, newline and text.
    Text is never truncated, other columns are ignored, and empty input produces no windows.
    """
    if not 0 <= history_tokens < budget or history_turns < 0:
        raise ValueError(
            "the history must not be negative, and must be smaller than the budget"
        )
    measured = _measure_turns(turns, count_tokens)
    totals = measured.groupBy("conversation").agg(
        F.count("*").alias("group_size"), F.sum("tokens").alias("total")
    )
    over_budget = stage_rows(totals.filter(F.col("total") > budget))
    short_chats, long_chats = (
        join_skewed_groups(measured, over_budget, "conversation", "turn", how)
        for how in ("anti", "semi")
    )
    assigned = stage_rows(
        _assign_spans(_with_prefix_sums(long_chats), budget, history_tokens)
    ).rows
    split = assigned.withColumn("repeated", F.lit(False)).unionByName(
        _repeat_context_turns(assigned, history_turns)
    )
    unsplit = short_chats.withColumns({"place": F.lit(0), "repeated": F.lit(False)})
    return _render_windows(
        split.unionByName(unsplit, allowMissingColumns=True), learn_turn_end
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted window into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        line_end = F.instr(turn, "\n")
        role = F.substring(turn, len(TURN_START) + 1, line_end - len(TURN_START) - 1)
        body = F.substr(turn, line_end + 1)
        return F.struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(body, _TEXT_ESCAPES).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_END}\E\n"), ""), parse_turn
    )


def target_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each loss span of a formatted window."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(
            F.substring(text, span["start"] + 1, span["end"] - span["start"]),
            _TEXT_ESCAPES,
        ),
    )


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for raw, escaped in escapes:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return _escape(text, tuple((escaped, raw) for raw, escaped in reversed(escapes)))


def _measure_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    role, text = or_empty("role"), or_empty("text")
    return turns.select(
        # Wrap the ID in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        F.conv(F.substring(F.md5(F.concat_ws("\n", role, text)), 1, 15), 16, 10)
        .cast("long")
        .alias("tie"),
        role.alias("role"),
        text.alias("text"),
        (count_tokens(text).cast("long") + TEMPLATE_TOKENS).alias("tokens"),
    )


def _with_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add ``place`` (turn position), ``before`` (preceding tokens) and ``system`` (system prompt tokens, or 0)."""
    opening_candidate = F.expr(
        "struct(turn, tie, IF(role = 'system', tokens, 0) AS system)"
    )
    prepared = turns.withColumns({"one": F.lit(1), "as_opening": opening_candidate})
    aggs = {
        "place": total("one"),
        "before": total("tokens"),
        "opening": min_aggregate("as_opening"),
    }
    return with_running_aggregates(
        prepared, ["conversation"], ["turn", "tie"], aggs, inclusive=False
    ).selectExpr(
        *turns.columns,
        "ifnull(place, 0) AS place",
        "ifnull(before, 0) AS before",
        "ifnull(opening, as_opening).system AS system",
    )


def _assign_spans(turns: DataFrame, budget: int, history_tokens: int) -> DataFrame:
    """Add ``room`` (the budget left after the system turn) and ``span`` (the window in which the turn is new).

    The first span covers ``room`` tokens, and the rest are split into strides of ``room - history_tokens``. A turn is
    assigned to the stride in which it ends. If it starts more than ``history_tokens`` before that stride, it gets its
    own span.
    """
    return (
        turns.withColumn("room", F.greatest(budget - F.col("system"), F.lit(1)))
        .withColumn("stride", F.greatest(F.col("room") - history_tokens, F.lit(1)))
        .withColumn(
            "step",
            F.expr(
                "greatest(before + tokens - system - room + stride - 1, 0) div stride"
            ),
        )
        .withColumn(
            "span",
            F.expr("2 * step - int(step > 0 AND before - system < step * stride)"),
        )
        .drop("stride", "step")
    )


def _repeat_context_turns(turns: DataFrame, history_turns: int) -> DataFrame:
    """Return copies of the system turn and of the history turns that fit, for each span after the first."""
    later_spans = (
        turns.filter("span > 0")
        .groupBy("conversation", F.col("span").alias("later_span"))
        .agg(
            F.min("place").alias("first"),
            F.max(F.col("before") + F.col("tokens")).alias("span_end"),
        )
        .filter("first > 0")
    )
    recent_positions = f"sequence(greatest(first - {history_turns}, 0), first)"
    context_positions = F.expr(
        f"array_remove(array_union(array(0L), {recent_positions}), first)"
    )
    context_lookup = stage_rows(
        later_spans.withColumn("place", F.explode(context_positions))
    )
    fits_in_history = f"place >= first - {history_turns} AND span_end - before <= room"
    return (
        join_lookup(turns, context_lookup, ["conversation", "place"])
        .filter(f"(place = 0 AND system > 0) OR ({fits_in_history})")
        .withColumn("span", F.col("later_span"))
        .select(*turns.columns, F.lit(True).alias("repeated"))
    )


def _render_windows(window_turns: DataFrame, learn_turn_end: bool) -> DataFrame:
    """Render the turns of each span as one window. Unsplit conversations have a null span."""
    header = F.concat(
        F.lit(TURN_START), _escape(F.col("role"), _ROLE_ESCAPES), F.lit("\n")
    )
    body = _escape(F.col("text"), _TEXT_ESCAPES)
    is_target = (F.col("role") == "assistant") & ~F.col("repeated")
    rendered_turn = F.struct(
        "place",
        "turn",
        "tie",
        F.concat(header, body, F.lit(TURN_END + "\n")).alias("text"),
        F.length(header).alias("skip"),
        F.when(is_target, F.length(body) + learn_turn_end * len(TURN_END))
        .otherwise(0)
        .alias("learn"),
    )
    windows = window_turns.groupBy("conversation", "span").agg(
        F.expr("min(place) FILTER (WHERE NOT repeated) AS first_turn"),
        F.count_if("repeated").cast("int").alias("n_repeated"),
        F.sum("tokens").alias("n_tokens"),
        F.bool_and(F.isnull("span")).alias("is_whole"),
        F.sort_array(F.collect_list(rendered_turn)).alias("pieces"),
    )
    return windows.select(
        "conversation.conv_id",
        "first_turn",
        "n_repeated",
        "n_tokens",
        "is_whole",
        F.array_join("pieces.text", "").alias("text"),
        _loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def _loss_spans(rendered_turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + turn["skip"]
        span = F.struct(start.alias("start"), (start + turn["learn"]).alias("end"))
        spans = F.when(turn["learn"] > 0, F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(
            (acc["length"] + F.length(turn["text"])).alias("length"),
            spans.alias("spans"),
        )

    initial = F.expr(
        "cast(struct(0, array()) AS struct<length: int, spans: array<struct<start: int, end: int>>>)"
    )
    return F.aggregate(rendered_turns, initial, add_turn)["spans"]
