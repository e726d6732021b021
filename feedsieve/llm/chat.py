"""Format conversations as training windows within a token budget, using only Spark built-ins.

A turn is rendered as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Control tokens in
roles and texts are escaped with a backslash after their first character. Existing backslashes in
that position get one more, so escaping is reversible and leaves all other text unchanged.

Prefix sums of the turns' token counts split a conversation into sections of bounded size. Each is
packed into windows independently, so no task has to collect an entire conversation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_add,
    try_element_at,
    when,
)

from feedsieve.llm.prefix_sums import with_prefix_sums
from feedsieve.llm.rows import integer_divide, sanitize_text, word_count

_OPEN_ROLE = "<|"
_CLOSE_ROLE = "|>\n"
_END_OF_TURN = "</s>\n"
_MARKER_TOKENS = 2
# Matches the first character of <s>, </s>, <|, |>, [INST] or [/INST], whether escaped or not.
_CONTROL_TOKEN_PATTERN = r"(<(?=\\*+(?:/?s>|\|))|\|(?=\\*+>)|\[(?=\\*+/?INST\]))"

_TURNS_PER_SLICE = 4096
_WINDOWS_PER_SECTION = 32
_UNBOUNDED = 2**63 - 1


def format_chats(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = word_count,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    A window holds the conversation's leading system turn, if any, then up to ``history`` tokens of
    preceding turns, then as many new turns as fit the ``budget``. Every turn is new in exactly one
    window, and the loss mask covers assistant text only in that window. An oversized turn is not
    truncated; it gets its own window, whose ``tokens`` exceed the budget.

    Null texts and roles are treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form
    one conversation.

    Returns:
        One row per window: ``conv_id``; ``token_offset``, where its new turns begin in the
        conversation; ``text``; ``tokens``; ``n_repeated``, the number of leading context turns;
        and ``loss_spans``, each a ``start`` and exclusive ``end`` in code points of the text.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    section_tokens = budget * _WINDOWS_PER_SECTION
    sections = _group_into_sections(
        _compute_turn_offsets(turns, count_tokens), section_tokens, history
    )
    with_offsets = sections.withColumn(
        "openings", _compute_window_offsets(budget, history, section_tokens)
    )

    def build_window(offsets: Column, index: Column) -> Column:
        end = coalesce(get("openings", index + 1)["start"], lit(_UNBOUNDED))
        window_turns = F.filter(
            "turns",
            lambda turn: turn["pinned"]
            | turn["start"].between(offsets["since"], end - 1),
        )
        return struct(
            offsets["start"].alias("token_offset"), window_turns.alias("turns")
        )

    return _render_windows(
        with_offsets.select("conversation", inline(transform("openings", build_window)))
    )


def escape(text: Column) -> Column:
    """Escape the chat template's control tokens in ``text``."""
    return regexp_replace(text, _CONTROL_TOKEN_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, _CONTROL_TOKEN_PATTERN + r"\\", "$1")


def parse_turns(text: Column) -> Column:
    """Parse a window's text back into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(_OPEN_ROLE) + 1)), rf"\Q{_CLOSE_ROLE}\E", 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(text, rf"\Q{_END_OF_TURN}\E"), ""), parse_turn)


def extract_targets(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _compute_turn_offsets(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Format each turn and add its token and code point offsets within the conversation."""
    role = sanitize_text("role")
    text = sanitize_text()
    turn_number = coalesce(col("turn").cast("bigint"), lit(_UNBOUNDED))
    escaped = turns.select(
        struct("conv_id").alias("conversation"),
        integer_divide(turn_number, _TURNS_PER_SLICE).alias("slice"),
        turn_number.alias("number"),
        role.alias("role"),
        escape(text).alias("body"),
    )
    header = concat(lit(_OPEN_ROLE), escape(col("role")), lit(_CLOSE_ROLE))
    with_lengths = escaped.withColumns(
        {
            "header": header,
            "tokens": count_tokens(col("body")).cast("bigint") + _MARKER_TOKENS,
            "chars": (length(header) + length("body") + len(_END_OF_TURN)).cast(
                "bigint"
            ),
        }
    )
    return with_prefix_sums(
        with_lengths,
        ["tokens", "chars"],
        ["conversation", "slice"],
        ["number", "role", "body"],
    )


def _group_into_sections(
    turns: DataFrame, section_tokens: int, history: int
) -> DataFrame:
    """Collect the ``turns`` that start in each section, preceded by any it may need as context."""
    start = col("tokens_before")
    is_pinned = (start == 0) & (col("role") == "system")
    needed_until = when(is_pinned, col("tokens_total") - 1).otherwise(start + history)
    section_ids = sequence(
        *(integer_divide(offset, section_tokens) for offset in (start, needed_until))
    )
    turn = struct(
        start.alias("start"),
        "tokens",
        is_pinned.alias("pinned"),
        (col("role") == "assistant").alias("is_target"),
        (col("chars_before") + col("chars")).alias("char_end"),
        "header",
        "body",
    )
    return (
        turns.select(
            "conversation", turn.alias("turn"), explode(section_ids).alias("section")
        )
        .groupBy("conversation", "section")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )


def _compute_window_offsets(budget: int, history: int, section_tokens: int) -> Column:
    """Compute the token offsets of the history and first new turn of each window in a section."""
    first_turn = col("turns")[0]
    pinned_tokens = when(first_turn["pinned"], first_turn["tokens"]).otherwise(0)
    capacity = budget - pinned_tokens

    def pack_turn(acc: Column, turn: Column) -> Column:
        history_start = try_element_at(acc, lit(-1))["since"]
        min_start = turn["start"] - greatest(
            lit(0), least(lit(history), capacity - turn.tokens)
        )
        first_history_turn = F.filter(
            "turns", lambda other: other["start"] >= min_start
        )[0]
        new_window = struct(
            greatest(first_history_turn["start"], pinned_tokens).alias("since"),
            turn["start"].alias("start"),
        )
        fits = turn["start"] + turn["tokens"] - history_start <= capacity
        return when(fits, acc).otherwise(concat(acc, array(new_window)))

    new_turns = F.filter(
        "turns", lambda turn: turn["start"] >= col("section") * section_tokens
    )
    return aggregate(
        new_turns, array().cast("array<struct<since bigint, start bigint>>"), pack_turn
    )


def _render_windows(windows: DataFrame) -> DataFrame:
    def is_new(turn: Column) -> Column:
        return turn["start"] >= col("token_offset")

    def build_loss_span(turn: Column) -> Column:
        end = (turn["char_end"] - col("char_offset")).cast("int") - len(_END_OF_TURN)
        return struct((end - length(turn["body"])).alias("start"), end.alias("end"))

    parts = transform(
        "turns", lambda turn: concat(turn.header, turn.body, lit(_END_OF_TURN))
    )
    # New turns form a contiguous suffix of the window, so compute their offsets from its end.
    char_offset = element_at("turns", -1)["char_end"] - length("text")
    targets = F.filter("turns", lambda turn: turn["is_target"] & is_new(turn))
    return (
        windows.withColumn("text", array_join(parts, ""))
        .withColumn("char_offset", char_offset)
        .select(
            "conversation.conv_id",
            "token_offset",
            "text",
            aggregate("turns.tokens", lit(0).cast("bigint"), try_add).alias("tokens"),
            size(F.filter("turns", lambda turn: ~is_new(turn))).alias("n_repeated"),
            transform(targets, build_loss_span).alias("loss_spans"),
        )
    )
