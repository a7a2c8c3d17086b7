"""Reconstruct conversations from an event log and format them for training.

A chat service logs change events for each message rather than its final text. An event has a ``conv_id``, a sequence
number ``seq``, the ``message_id`` that orders its message in the conversation, a ``kind``, a ``role`` and a ``text``:

==============  ===============================================================
``start``       creates a message with its role and any initial text
``delta``       appends streamed text
``edit``        replaces the current text
``regenerate``  discards the current text; later deltas form the new response
``delete``      removes the message, unless it is started or edited again later
==============  ===============================================================

The log is partitioned by conversation. Long conversations are split into *sections* of consecutive message ids to
spread them across tasks and rows; concatenating the sections in order gives the full text. Reconstruction and
rendering share one shuffle.
"""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions.clock import floor_div
from changestream.llm import tasks

# Control strings that delimit a turn of each role. Any other role is written between ROLE_OPENS and ROLE_CLOSES.
ROLE_DELIMITERS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
ROLE_OPENS = "[ROLE]"
ROLE_CLOSES = "[/ROLE]"
OTHER_CLOSES = "[/TURN]"
CONTROL_STRINGS = (
    *itertools.chain(*ROLE_DELIMITERS.values()),
    ROLE_OPENS,
    ROLE_CLOSES,
    OTHER_CLOSES,
)

# Control strings and existing entities in a text are escaped by replacing their first character with an entity.
_ENTITIES = {"[": "&#91;", "<": "&lt;", "&": "&amp;"}

# Events with equal sequence numbers are applied in this order.
_EVENT_KINDS = ("start", "regenerate", "delta", "edit", "delete")

_SECTION_KEYS = ("conv_id", "section")
_AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def reconstruct_messages(events: DataFrame, section_messages: int = 256) -> DataFrame:
    """Return the final ``role`` and ``text`` of each message, with its ``conv_id``, ``section`` and ``message_id``.

    Duplicate events are applied once. Null sequence numbers sort first, and ties are broken by kind and then
    by text. The latest non-null role is used. A missing role or text becomes an empty string, and null ids are
    treated as regular keys. Unknown event kinds and extra columns are ignored.
    """
    event_log = events.select(
        "conv_id",
        floor_div("message_id", section_messages).alias("section"),
        "message_id",
        "seq",
        F.array_position(F.lit(list(_EVENT_KINDS)), F.col("kind")).alias("step"),
        F.coalesce("text", F.lit("")).alias("text"),
        "role",
        "kind",
    )
    deduplicated = (
        event_log.filter(F.col("step") > 0).repartition(*_SECTION_KEYS).distinct()
    )
    newest_first = Window.partitionBy(*_SECTION_KEYS, "message_id").orderBy(
        *map(F.desc, ("seq", "step", "text", "role"))
    )
    newer_events = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    ranked = deduplicated.withColumns(
        {
            "age": F.row_number().over(newest_first),
            "stands": F.count_if(F.col("kind") != "delta").over(newer_events) == 0,
        }
    )
    fragments = F.sort_array(
        F.collect_list(F.when(F.col("stands"), F.struct("age", "text"))), asc=False
    )
    messages = ranked.groupBy(*_SECTION_KEYS, "message_id").agg(
        F.coalesce(
            F.min_by("role", F.when(F.col("role").isNotNull(), F.col("age"))), F.lit("")
        ).alias("role"),
        F.concat_ws("", fragments["text"]).alias("text"),
        F.bool_or(F.col("stands") & (F.col("kind") == "delete")).alias("deleted"),
    )
    return messages.filter(~F.col("deleted")).drop("deleted")


def render_sections(messages: DataFrame) -> DataFrame:
    """Render each section from :func:`reconstruct_messages` as one row with ``formatted`` text and ``loss_spans``.

    A span holds the zero-based ``start`` and the ``length``, in code points, of one escaped assistant text.
    """
    role, body = F.col("role"), F.col("body")
    delimiter_map = F.create_map(
        *(
            F.lit(value)
            for name, pair in ROLE_DELIMITERS.items()
            for value in (name, list(pair))
        )
    )
    fallback_delimiters = F.array(
        F.concat(F.lit(ROLE_OPENS), escape(role), F.lit(ROLE_CLOSES)),
        F.lit(OTHER_CLOSES),
    )
    delimiters = F.coalesce(
        F.try_element_at(delimiter_map, role), fallback_delimiters
    ).alias("marks")
    turns = messages.select(
        *_SECTION_KEYS,
        "message_id",
        "role",
        delimiters,
        escape(F.col("text")).alias("body"),
    )

    open_tag = F.col("marks")[0]
    close_tag = F.col("marks")[1]
    rendered_turn = F.concat(open_tag, body, close_tag)
    end_offset = F.sum(F.length(rendered_turn)).over(
        Window.partitionBy(*_SECTION_KEYS).orderBy("message_id")
    )
    span = F.struct(
        (end_offset - F.length(close_tag) - F.length(body)).alias("start"),
        F.length(body).alias("length"),
    )
    turns_with_spans = turns.withColumns(
        {"piece": rendered_turn, "span": F.when(role == "assistant", span)}
    )
    return turns_with_spans.groupBy(*_SECTION_KEYS).agg(
        F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct("message_id", "piece")))["piece"]
        ).alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """Escape the control strings and reserved entities in a text, leaving everything else unchanged."""
    text = F.regexp_replace(
        text,
        f"&(?={_build_alternation_regex(entity[1:] for entity in _ENTITIES.values())})",
        _ENTITIES["&"],
    )
    for control in CONTROL_STRINGS:
        text = F.replace(
            text, F.lit(control), F.lit(_ENTITIES[control[0]] + control[1:])
        )
    return text


def unescape(text: Column) -> Column:
    """Restore the original text from the output of :func:`escape`."""
    for character, entity in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array with the ``role`` and ``text`` of each turn."""
    close_pattern = _build_alternation_regex(
        [close_tag for _, close_tag in ROLE_DELIMITERS.values()] + [OTHER_CLOSES]
    )

    def parse_turn(turn: Column) -> Column:
        def build_turn(role: Column, prefix_length: Column | int) -> Column:
            return F.struct(
                role.alias("role"),
                unescape(F.substr(turn, F.lit(prefix_length + 1))).alias("text"),
            )

        header = F.substring_index(turn, ROLE_CLOSES, 1)
        parsed = build_turn(
            unescape(F.substr(header, F.lit(len(ROLE_OPENS) + 1))),
            F.length(header) + len(ROLE_CLOSES),
        )
        for role, (open_tag, _) in ROLE_DELIMITERS.items():
            parsed = F.when(
                turn.startswith(open_tag), build_turn(F.lit(role), len(open_tag))
            ).otherwise(parsed)
        return parsed

    return F.transform(
        F.array_remove(F.split(formatted, close_pattern), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask."""
    return F.transform(
        spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )


def audit_conversations(sections: DataFrame) -> DataFrame:
    """Parse formatted sections and return each conversation's sizes and SHA-256 digests.

    ``turns_sha256`` covers the role and text of every turn, each followed by a line feed, and ``loss_sha256``
    covers the texts in the loss mask. A digest cannot be computed in parallel, so each conversation is streamed
    through a single task, section by section.
    """
    turns, newline = F.col("turns"), F.lit("\n")
    lines = F.transform(
        turns, lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    parsed = sections.select(
        "*", parse_turns(F.col("formatted")).alias("turns")
    ).select(
        *_SECTION_KEYS,
        F.size(turns).alias("n_turns"),
        F.concat_ws("", lines).alias("said"),
        F.concat_ws(
            "", extract_loss_texts(F.col("formatted"), F.col("loss_spans"))
        ).alias("learned"),
        F.length("formatted").alias("formatted_chars"),
    )
    return tasks.map_batches(
        parsed.repartition("conv_id").sortWithinPartitions(*_SECTION_KEYS),
        _digest_batches,
        _AUDIT_SCHEMA,
    )


def _build_alternation_regex(literals: Iterable[str]) -> str:
    return "|".join(map(re.escape, literals))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sections = (section for batch in batches for section in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in itertools.groupby(sections, itemgetter("conv_id"))
    )
    while rows := list(itertools.islice(digests, 10_000)):
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(conv_id: int | None, sections: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for section in sections:
        turns_hash.update(section["said"].encode())
        loss_hash.update(section["learned"].encode())
        n_turns += section["n_turns"]
        loss_chars += len(section["learned"])
        formatted_chars += section["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
