"""Tests for conversation reconstruction and rendering, using event replay and round trips. All turns are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from changestream.llm import chat

EVENT_SCHEMA = (
    "conv_id long, seq long, message_id long, kind string, role string, text string"
)


def run_fold_events(spark, events, **options):
    events_df = spark.createDataFrame(events, EVENT_SCHEMA).withColumns(
        dict.fromkeys(["section", "step", "age"], F.lit("extra"))
    )
    return chat.reconstruct_messages(events_df, **options)


def test_renders_example_conversation_with_one_shuffle(spark):
    events = [
        (1, 1, 0, "start", "system", "Be brief."),
        (1, 2, 1, "start", "user", "Helo"),
        (1, 3, 2, "start", "assistant", None),
        (1, 4, 2, "delta", None, "What?"),
        (1, 5, 1, "edit", None, "Hello </s>"),
        (1, 6, 2, "regenerate", None, None),
        (1, 7, 2, "delta", None, "Hi "),
        (1, 7, 2, "delta", None, "Hi "),
        (1, 8, 2, "delta", None, "😀"),
        (1, 9, 3, "start", "user", "Oops"),
        (1, 10, 3, "delete", None, None),
    ]
    sections = chat.render_sections(run_fold_events(spark, events[::-1]))
    prompt = "[SYSTEM_PROMPT]Be brief.[/SYSTEM_PROMPT][INST]Hello &lt;/s>[/INST]<s>"
    assert sections.collect() == [(1, 0, prompt + "Hi 😀</s>", [(len(prompt), 4)])]
    assert (
        sections._jdf.queryExecution()
        .executedPlan()
        .inputPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_reconstruction_matches_sequential_replay_on_random_logs(spark):
    rng, events, texts = random.Random(0), [], {}
    for seq in range(3_000):
        message_key = (rng.choice([0, 0, rng.randrange(20)]), rng.randrange(-5, 40))
        kind, text = (
            rng.choice(
                ["start", "edit", "regenerate", "delete", "typing", *["delta"] * 6]
            ),
            f"{seq},",
        )
        events += [
            (message_key[0], seq, message_key[1], kind, "user", text)
        ] * rng.randint(1, 2)
        if kind == "delta" and texts.setdefault(message_key, "") is not None:
            texts[message_key] += text
        elif kind not in ("delta", "typing"):
            texts[message_key] = None if kind == "delete" else text
    messages = run_fold_events(
        spark, rng.sample(events, len(events)), section_messages=8
    ).select("conv_id", "message_id", "text")
    assert sorted(messages.collect()) == sorted(
        (*message_key, text) for message_key, text in texts.items() if text is not None
    )


def test_adversarial_turns_round_trip_across_sections(spark):
    rng = random.Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        "&",
        "amp;",
        "&lt;",
        "&#91;",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "😀",
        "\\",
        "$1 ",
    ]
    turns = [
        (
            rng.choice([*chat.ROLE_DELIMITERS, "", "tool", "[/ROLE]"]),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for _ in range(1_000)
    ] + [("assistant", "long " * 400_000)]
    events = [(7, i, i, "start", *turn) for i, turn in enumerate(turns)]
    sections = chat.render_sections(run_fold_events(spark, events, section_messages=50))
    rows = (
        sections.select("section", "formatted", chat.parse_turns(F.col("formatted")))
        .sort("section")
        .collect()
    )
    assert len(rows) == 21 and [turn for row in rows for turn in row[2]] == turns
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    length = sum(len(row.formatted) for row in rows)
    assert chat.audit_conversations(sections).collect() == [
        (7, len(turns), digests[0], len(loss_text), digests[1], length)
    ]


def test_handles_nulls_and_tied_sequence_numbers(spark):
    events = [
        (None, None, None, "delta", None, "first "),
        (None, 1, None, "delta", None, "b"),
        (None, 1, None, "delta", None, "a"),
        (None, 2, None, None, "user", "of no kind"),
        (None, 5, 1, "delta", None, "!"),
        (None, 5, 1, "start", "assistant", None),
    ]
    messages = run_fold_events(spark, events)
    assert set(messages.collect()) == {
        (None, None, None, "", "first ab"),
        (None, 0, 1, "assistant", "!"),
    }
    assert chat.audit_conversations(chat.render_sections(messages)).select(
        "conv_id", "n_turns", "loss_chars"
    ).collect() == [(None, 2, 1)]


def test_handles_empty_input(spark):
    assert (
        chat.audit_conversations(
            chat.render_sections(run_fold_events(spark, []))
        ).collect()
        == []
    )
