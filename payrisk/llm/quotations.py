"""Convert message threads with ``>`` quotations into reply-ordered conversations with the quoted text removed.

Each message is split by quote level. The sentences at each level are normalised and hashed, and quoted sentences
are joined to the message they first appeared in. This identifies a reply's parent even if the quotation is partial
or rewrapped. The join uses only hashes, and no step holds more than one part of a conversation in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.documents import (
    SHUFFLE_CLEANUP_CONF,
    evaluate_once,
    text_key,
    null_to_empty,
)
from payrisk.llm.reply_order import with_reply_position
from payrisk.operators.ordering import with_rank
from payrisk.operators.skew import lookup_join
from payrisk.session import default_settings
from payrisk.sources.scratch import materialize, create_scratch_dir, scratch_scope
from payrisk.sources.sizes import broadcast_if_small
from payrisk.sources.stored import write_report

MIN_PASSAGE_CHARS = 8
MESSAGES_PER_PART = 256

_MESSAGE_KEY = ["thread", "label"]
_QUOTE_PREFIX = r"^[ \t]*>[> \t]*"
# A line such as "On Monday, Kim wrote:" that introduces a quotation, and the quoted lines themselves.
_ATTRIBUTION_LINE = r"(?md)^.*\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^\n:]{0,80}:[ \t\r]*\n(?=\s*+>)"
_QUOTED_LINE = r"(?md)^[ \t]*>.*\n?"
_SENTENCE_BOUNDARY = r"[.!?]\s"


def strip_quoted_text(text: Column) -> Column:
    """Remove quoted lines and their attribution lines, then trim leading and trailing whitespace."""
    unquoted = F.regexp_replace(
        F.regexp_replace(text, _ATTRIBUTION_LINE, ""), _QUOTED_LINE, ""
    )
    return F.btrim(
        F.when(text.contains(">"), unquoted).otherwise(text), F.lit(" \t\r\n")
    )


def extract_passages(text: Column) -> Column:
    """Return the quote ``level`` (0 if unquoted), ``hash`` and length in ``chars`` of each sentence in the text.

    Case, punctuation and whitespace are ignored. A line break may or may not end a sentence, so passages from both
    segmentations are returned.
    """

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, _QUOTE_PREFIX, 0), F.lit(">"))
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_PREFIX, "").alias("body"),
        )

    def extract_at_level(lines: Column, level: Column) -> Column:
        def split_sentences(block: Column) -> Column:
            return F.array_union(
                F.split(block, rf"{_SENTENCE_BOUNDARY}|\n"),
                F.split(block, rf"{_SENTENCE_BOUNDARY}|\n\s*\n"),
            )

        def build_passage(sentence: Column) -> Column:
            return F.struct(
                level.alias("level"),
                F.xxhash64(sentence).alias("hash"),
                F.length(sentence).alias("chars"),
            )

        bodies = F.transform(
            lines,
            lambda line: F.when(line["level"] == level, line["body"]).otherwise(""),
        )
        sentences = evaluate_once(
            F.concat(F.array_join(bodies, "\n"), F.lit("\n")), split_sentences
        )
        normalized = F.array_distinct(
            F.transform(
                sentences,
                lambda sentence: F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", ""),
            )
        )
        return F.transform(
            F.filter(
                normalized, lambda sentence: F.length(sentence) >= MIN_PASSAGE_CHARS
            ),
            build_passage,
        )

    def extract_all_levels(lines: Column) -> Column:
        return F.flatten(
            F.transform(
                F.array_distinct(lines["level"]),
                lambda level: extract_at_level(lines, level),
            )
        )

    cleaned_text = F.lower(
        F.when(
            text.contains(">"), F.regexp_replace(text, _ATTRIBUTION_LINE, "\n")
        ).otherwise(text)
    )
    return evaluate_once(
        F.transform(F.split(cleaned_text, "\n"), parse_line), extract_all_levels
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """Return one row per distinct message (``conv_id``, ``turn``, ``role``, ``text``) with its reply-order position.

    A message's parent is the earlier message that contributed the most quoted text, at the shallowest quote level
    with a known source; ties go to the latest source. Without such a source, the parent is the previous message.
    Returns ``conv_id``, ``position`` (1-based; each message is followed by its replies, oldest first), ``turn``,
    ``role``, ``text`` after :func:`strip_quoted_text`, and ``quoted_turn`` and ``quote_level`` (null if unlinked).

    Null texts are treated as empty, and texts are never truncated. Null roles stay null, and rows with a null
    ``conv_id`` form one conversation. Null turns sort last, and ties on turn are broken by role and text hash.
    Rows are deduplicated, other columns are ignored, and empty input gives empty output.
    """
    texts = _keyed_texts(messages)
    positioned = _message_positions(texts).join(
        texts.dropDuplicates(_MESSAGE_KEY), _MESSAGE_KEY
    )
    text = strip_quoted_text(F.col("text")).alias("text")
    return positioned.select(
        "thread.conv_id",
        "position",
        "label.turn",
        "label.role",
        text,
        "quoted_turn",
        "quote_level",
    )


def format_conversations(
    messages: DataFrame, part_messages: int = MESSAGES_PER_PART
) -> DataFrame:
    """Format conversations as transcripts without quoted text. Long ones are split across rows, never truncated.

    Returns ``conv_id``, ``part`` (0-based), ``n_messages``, ``n_quoting``, the ``turns`` and ``quoted_turns`` in
    reply order, and a ``transcript`` with a ``<|role|>`` line before each text. Null roles render as ``unknown``.
    Ordering and the handling of nulls, ties, duplicate rows and other columns follow :func:`link_replies`.
    """

    def render_message(position_entry: Column, text_entry: Column) -> Column:
        role = F.coalesce(position_entry["label"]["role"], F.lit("unknown"))
        rendered = F.concat(F.lit("<|"), role, F.lit("|>\n"), text_entry["text"])
        fields = {
            "position": position_entry["position"],
            "turn": position_entry["label"]["turn"],
            "quoted_turn": position_entry["quoted_turn"],
        }
        return F.struct(
            *[value.alias(name) for name, value in fields.items()],
            rendered.alias("rendered"),
        )

    texts = _keyed_texts(messages)
    positions = _message_positions(texts).withColumn(
        "part", F.floor((F.col("position") - 1) / part_messages)
    )
    long_threads = broadcast_if_small(
        positions.filter(F.col("position") == part_messages + 1).select("thread")
    )
    # Short conversations fit in part 0, so their texts skip the positions join and are shuffled only by the groupBy.
    unquoted = texts.withColumn("text", strip_quoted_text(F.col("text")))
    short_thread_texts = unquoted.join(long_threads, "thread", "left_anti").withColumn(
        "part", F.lit(0)
    )
    long_thread_texts = unquoted.join(
        long_threads, "thread", "left_semi"
    ).dropDuplicates(_MESSAGE_KEY)
    texts_with_part = short_thread_texts.unionByName(
        long_thread_texts.join(positions.select(*_MESSAGE_KEY, "part"), _MESSAGE_KEY)
    )

    text_struct = F.when(F.isnotnull("text"), F.struct("label", "text"))
    position_struct = F.when(
        F.isnotnull("position"), F.struct("label", "position", "quoted_turn")
    )
    rendered_messages = F.zip_with(
        F.sort_array(F.collect_list(position_struct)),
        F.sort_array(F.collect_set(text_struct)),
        render_message,
    )
    grouped = texts_with_part.unionByName(positions, allowMissingColumns=True).groupBy(
        "thread", "part"
    )
    return grouped.agg(
        F.sort_array(rendered_messages).alias("messages"),
        F.count("quote_level").alias("n_quoting"),
    ).select(
        "thread.conv_id",
        "part",
        F.size("messages").cast("bigint").alias("n_messages"),
        "n_quoting",
        F.col("messages.turn").alias("turns"),
        F.col("messages.quoted_turn").alias("quoted_turns"),
        F.array_join("messages.rendered", "\n").alias("transcript"),
    )


def _keyed_texts(messages: DataFrame) -> DataFrame:
    """Key each message's ``text`` by ``thread`` and ``label``, its id and chronological sort key within the thread."""
    # Struct keys make joins null-safe for ids and turns. The hash lets messages be sorted without their text.
    label = F.struct(
        F.isnull("turn").alias("is_last"), "turn", "role", text_key(null_to_empty())
    ).alias("label")
    texts = messages.select(
        F.struct("conv_id").alias("thread"), label, null_to_empty().alias("text")
    )
    # Match the all-nullable schema of materialized keys, so that a later cast does not force a shuffle of the texts.
    return texts.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in texts.dtypes}
    )


def _message_positions(texts: DataFrame) -> DataFrame:
    """Compute ``position``, ``quoted_turn`` and ``quote_level`` for each distinct message.

    Intermediate tables are cleaned up; only the result remains in scratch storage.
    """
    spark = texts.sparkSession
    with default_settings(spark, SHUFFLE_CLEANUP_CONF), scratch_scope(spark):
        distinct_keys = materialize(texts.select(*_MESSAGE_KEY).distinct())
        ranked = materialize(with_rank(distinct_keys, ["thread"], ["label"], "number"))
        parents = ranked.select(
            F.struct(*_MESSAGE_KEY).alias("source"), F.col("number").alias("parent")
        )
        links = lookup_join(
            materialize(_quotation_links(texts)), parents, "source", spread_by="label"
        )
        positioned = with_reply_position(
            materialize(ranked.join(links, _MESSAGE_KEY, "left"))
        )
        positions = positioned.select(
            *_MESSAGE_KEY,
            "position",
            F.col("source.label.turn").alias("quoted_turn"),
            "quote_level",
        )
        return write_report(positions, f"{create_scratch_dir(spark)}/places")


def _quotation_links(texts: DataFrame) -> DataFrame:
    """Return the best-matching ``source`` and its ``quote_level`` for each message that quotes an earlier one."""

    def explode_passages(df: DataFrame) -> DataFrame:
        passages = df.select(*_MESSAGE_KEY, F.inline(extract_passages(F.col("text"))))
        return passages.withColumn("passage", F.struct("thread", "hash"))

    quoted_passages = materialize(
        explode_passages(texts.filter(F.col("text").contains(">"))).filter("level > 0")
    )
    origins = (
        explode_passages(texts)
        .filter("level = 0")
        .groupBy("passage")
        .agg(F.min("label").alias("origin"))
    )
    matches = lookup_join(
        quoted_passages, origins, "passage", spread_by="label"
    ).filter("origin < label")
    sources = matches.groupBy(*_MESSAGE_KEY, "level", "origin").agg(
        F.sum("chars").alias("chars")
    )
    link = F.expr(
        "struct(struct(thread, origin AS label) AS source, level AS quote_level)"
    )
    best_link = F.max_by(link, F.struct(-F.col("level"), "chars", "origin"))
    return (
        sources.groupBy(*_MESSAGE_KEY)
        .agg(best_link.alias("best"))
        .select(*_MESSAGE_KEY, "best.*")
    )
