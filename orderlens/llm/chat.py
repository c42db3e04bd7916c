"""Convert conversations to training examples: one per assistant turn, with all earlier turns as context.

A turn is serialized as ``<turn>role``, a newline, its text and ``</turn>``. In roles and texts, ``&`` and ``<`` are
escaped as ``&amp;`` and ``&lt;``, so content cannot inject turn delimiters and always round-trips exactly.

Each example contains its full prefix, so total output size is quadratic in conversation length. Long conversations are
therefore split into *sections* by turn number. Sections are distributed across tasks, where each is formatted and
expanded into its part of every example that contains it. Only reply counts are exchanged between sections, and the
text is shuffled once, before expansion.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    get,
    last,
    left,
    lit,
    regexp_extract_all,
    replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

TURN_START, TURN_END = "<turn>", "</turn>\n"
SECTION_TURNS = 256
_END_TURN_SENTINEL = 2**63 - 1
_TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), replacements, text
    )


def _unescape(text: Column) -> Column:
    return _replace_all(
        text, [(escaped, plain) for plain, escaped in reversed(_ROLE_ESCAPES)]
    )


def _format_sections(turns: DataFrame) -> DataFrame:
    """Return each ``section``'s formatted text (``whole``), ``size``, and reply start/turn end offsets (``replies``)."""
    header = concat(
        lit(TURN_START), _replace_all(col("role"), _ROLE_ESCAPES), lit("\n")
    )
    body = concat(_replace_all(col("text"), _TEXT_ESCAPES), lit(TURN_END))
    turn_window = Window.partitionBy("section").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    end = F.sum(F.length(header) + F.length(body)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    formatted_turn = struct("end", concat(header, body).alias("turn"))
    reply_span = when(
        col("is_reply"), struct((col("end") - F.length(body)).alias("start"), "end")
    )
    return (
        turns.withColumn("end", end)
        .groupBy("section")
        .agg(
            array_join(sort_array(collect_list(formatted_turn))["turn"], "").alias(
                "whole"
            ),
            F.max("end").alias("size"),
            sort_array(collect_list(reply_span)).alias("replies"),
        )
    )


def _example_ranges(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Return the ``first`` and ``last`` example containing each ``section``, plus its ``part`` and ``is_whole`` flag."""
    final_turn = F.max(struct(col("turn").isNull(), "turn", "role", "is_reply"))
    section_stats = turns.groupBy("section").agg(
        count_if("is_reply").alias("count"), final_turn.alias("final_turn")
    )
    section_window = Window.partitionBy("section.conv_id").orderBy("section.number")
    conversation_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_extra_example = (
        ~last("final_turn.is_reply").over(conversation_window) & keep_unanswered
    )
    return section_stats.select(
        "section",
        (row_number().over(section_window) - 1).alias("part"),
        (count("*").over(conversation_window) == 1).alias("is_whole"),
        (F.sum("count").over(section_window) - col("count")).cast("int").alias("first"),
        (F.sum("count").over(conversation_window) + has_extra_example.cast("int") - 1)
        .cast("int")
        .alias("last"),
    ).filter(col("first") <= col("last"))


def _expand_examples(
    turns: DataFrame, section_number: Column, trained_role: str, keep_unanswered: bool
) -> DataFrame:
    section = struct("conv_id", section_number.alias("number")).alias("section")
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    turns = turns.select(section, "turn", role, text).withColumn(
        "is_reply", col("role") == trained_role
    )
    # The hint keeps the expansion partitioned by section; the ranges are computed in one task per conversation.
    ranges = _example_ranges(turns, keep_unanswered).hint("shuffle_hash")
    sections = _format_sections(turns).join(ranges, "section")
    reply_span = get("replies", col("example") - col("first"))
    length = coalesce(reply_span.end, "size")
    loss_end = length - len(TURN_END)
    return sections.withColumn("example", explode(sequence("first", "last"))).select(
        "section.conv_id",
        "example",
        (col("example") == col("last")).alias("is_last"),
        "section",
        "part",
        "is_whole",
        length.alias("length"),
        when(reply_span.isNull(), col("whole"))
        .otherwise(left("whole", reply_span.end))
        .alias("text"),
        coalesce(reply_span.start, loss_end).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def build_prefix_examples(
    turns: DataFrame, trained_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training example.

    Returns ``conv_id``, ``example`` (zero-based), ``is_last``, the formatted ``text``, and the loss span from
    ``loss_start`` to ``loss_end`` (exclusive, in code points), which covers only the text of the example's final reply.
    With ``keep_unanswered``, a conversation that does not end with a reply gets a final example containing all its
    turns and an empty loss span. Use ``build_prefix_example_parts`` if a conversation may not fit in one row.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Null roles and texts are treated as empty,
    duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation.
    """
    return _expand_examples(turns, lit(0), trained_role, keep_unanswered).drop(
        "section", "part", "is_whole", "length"
    )


def build_prefix_example_parts(
    turns: DataFrame,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Like ``build_prefix_examples``, but emit one row per example and section to support any conversation length.

    To rebuild an example, concatenate the ``text`` of its rows in ``part`` order (zero-based). ``length`` and the loss
    offsets are relative to each row's text, and only the final part can have a non-empty loss span. A ``section`` spans
    ``section_turns`` turn numbers, so rows with the same turn number, including null, stay together. ``is_whole`` is
    true if the conversation has only one section.
    """
    if section_turns < 1:
        raise ValueError("a section must span at least one turn")
    section_number = coalesce(
        floor(col("turn") / section_turns), lit(_END_TURN_SENTINEL)
    )
    return _expand_examples(turns, section_number, trained_role, keep_unanswered)


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of (``role``, ``text``) structs."""
    pattern = f"{TURN_START}([^\n]*)\n([^<]*){TURN_END}"
    roles, texts = (
        transform(regexp_extract_all(text, lit(pattern), group), _unescape)
        for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, content: struct(role.alias("role"), content.alias("text")),
    )


def extract_target_text() -> Column:
    """Return the unescaped reply text in an example's loss span."""
    return _unescape(
        substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def _parse_sections(examples: DataFrame) -> DataFrame:
    """Parse examples in their existing partitions, hashing the text unless it must be merged with other sections."""
    if "section" not in examples.columns:
        single_part_columns = {
            "section": struct("conv_id"),
            "part": lit(0),
            "is_whole": lit(True),
        }
        examples = examples.withColumns(
            single_part_columns | {"length": F.length("text")}
        )
    keys = ["section", "part", "is_whole"]
    has_target = col("loss_start") < col("loss_end")
    last_example_text = when(col("is_last"), col("text")).alias("shown")
    reply = when(
        has_target, struct("example", extract_target_text().alias("text"))
    ).alias("reply")
    parsed = (
        examples.select(*keys, last_example_text, reply, "length")
        .groupBy(keys)
        .agg(
            parse_turns(F.max("shown")).alias("turns"),
            collect_list("reply").alias("replies"),
            F.sum("length").alias("formatted_chars"),
        )
    )
    lines = array_join(
        transform("turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))),
        "",
    )
    target_text = array_join(sort_array("replies")["text"], "")

    def hash_if_single_section(text: Column) -> Column:
        return when(col("is_whole"), sha2(text, 256)).otherwise(text)

    return parsed.select(
        "section.conv_id",
        "part",
        "is_whole",
        size("turns").alias("n_turns"),
        hash_if_single_section(lines).alias("lines"),
        F.length(target_text).alias("loss_chars"),
        hash_if_single_section(target_text).alias("trained"),
        "formatted_chars",
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums of examples, whole or in parts, to reconcile with the source.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline per turn) come from the last example; ``loss_chars``
    and ``loss_sha256`` cover all target text in order. ``formatted_chars`` is the total length of all examples. Spark's
    SHA-256 takes a single value, so unlike the expansion this collects one copy of each conversation into one row.
    """

    def compute_checksum(column: str) -> Column:
        concatenated = array_join(
            sort_array(collect_list(struct("part", column)))[column], ""
        )
        return when(F.max("is_whole"), concatenated).otherwise(sha2(concatenated, 256))

    return (
        _parse_sections(examples)
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            compute_checksum("lines").alias("turns_sha256"),
            F.sum("loss_chars").alias("loss_chars"),
            compute_checksum("trained").alias("loss_sha256"),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
    )
