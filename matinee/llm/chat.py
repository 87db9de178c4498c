"""Format conversations as training texts with a loss mask, validating each with a round-trip parse."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.batches import batch_struct_udf, expand_struct
from matinee.llm.chat_template import ChatTemplate
from matinee.operators.ordering import with_global_position
from matinee.operators.skew import skew_safe_join
from matinee.sources.scratch import materialize_to_parquet

TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    trained_roles: Collection[str] = ("assistant",),
    max_turns: int = 1_000,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, n_parts, text, loss_spans)``.

    ``loss_spans`` are the code point ranges that contain the text of ``trained_roles``. Each conversation
    produces one row unless it exceeds ``max_turns``, in which case it is split into parts of at most that
    many turns, numbered from 0. Each part is a valid conversation, no turn is dropped, and no task has to
    hold the whole conversation in memory.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate
    turns. A null role or text is treated as an empty string. Rows with a null ``conv_id`` are dropped, as
    are all other columns.
    """
    template = template or ChatTemplate()
    sanitize_exprs = (
        f"make_valid_utf8(coalesce({name}, '')) AS {name}" for name in ("role", "text")
    )
    turns_df = turns_df.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id", "turn IS NULL AS unnumbered", "turn", *sanitize_exprs
    )
    parts = _assign_parts(turns_df, max_turns).groupBy("conv_id", "part", "n_parts")
    parts = parts.agg(
        F.sort_array(F.collect_list(F.struct(*TURN_SORT_COLUMNS))).alias("turns")
    )

    def render_batch(roles: pa.Array, texts: pa.Array):
        rendered, parsed_chats = zip(
            *(
                template.render(list(zip(*chat)))
                for chat in zip(roles.tolist(), texts.tolist())
            )
        )
        return rendered, [
            [turn[2:] for turn in parsed if turn.role in trained_roles]
            for parsed in parsed_chats
        ]

    schema_ddl = "text string, loss_spans array<struct<start int, stop int>>"
    return expand_struct(
        parts, batch_struct_udf(render_batch, schema_ddl, "turns.role", "turns.text")
    ).drop("turns")


def parse_chats(
    formatted_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Add or replace ``turns``, parsed from ``text``, and ``loss_text``, the unescaped text covered by ``loss_spans``.

    ``turns`` is null if the text is null or does not match the grammar.
    """
    template = template or ChatTemplate()

    def parse_row(text, spans):
        parsed = template.parse(text)
        span_texts = (
            template.unescape(text[span["start"] : span["stop"]])
            for span in spans or []
        )
        return parsed and [turn[:2] for turn in parsed], "".join(span_texts)

    def parse_batch(texts: pa.Array, spans: pa.Array):
        return zip(*map(parse_row, texts.fill_null("").to_pylist(), spans.to_pylist()))

    schema_ddl = "turns array<struct<role string, text string>>, loss_text string"
    return expand_struct(
        formatted_df, batch_struct_udf(parse_batch, schema_ddl, "text", "loss_spans")
    )


def _assign_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only turns of conversations over ``max_turns`` are numbered, using range partitioning."""
    part_counts_df = turns_df.groupBy("conv_id").agg(
        F.expr(f"ceil(count(*) / {max_turns:d}) AS n_parts")
    )
    long_convs_df = materialize_to_parquet(
        part_counts_df.filter("n_parts > 1"), "long-conversations"
    )
    single_part_cols = {"part": F.expr("0L"), "n_parts": F.expr("1L")}
    if not (n_long := long_convs_df.count()):
        return turns_df.withColumns(single_part_cols)
    joined_df = skew_safe_join(turns_df, long_convs_df, "conv_id", table_rows=n_long)
    split_df, _ = with_global_position(
        joined_df.filter("n_parts IS NOT NULL"), ["conv_id", *TURN_SORT_COLUMNS]
    )
    split_df = skew_safe_join(
        split_df,
        split_df.groupBy("conv_id").agg(F.min("position").alias("first")),
        "conv_id",
        table_rows=n_long,
    )
    split_df = split_df.selectExpr(
        *turns_df.columns, f"(position - first) div {max_turns:d} AS part", "n_parts"
    )
    return (
        joined_df.filter("n_parts IS NULL")
        .withColumns(single_part_cols)
        .unionByName(split_df)
    )
