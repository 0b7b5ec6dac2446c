"""Tests for reconstructing conversations from quoted replies. All messages are synthetic."""

import random

from orderlake.llm import quotations
from orderlake.llm.quotations import to_chat_format, build_conversations
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows

MESSAGES_SCHEMA = "thread string, sent int, role string, text string"


def collect_turns(messages):
    """Return (sent, parent's sent, quote depth, conversation root's sent, position, text) for each message."""
    rows = build_conversations(messages).collect()
    sent_by_id = {row.message_id: row.sent for row in rows}
    return [
        (
            r.sent,
            sent_by_id.get(r.parent_id),
            r.quote_depth,
            sent_by_id[r.conversation_id],
            r.position,
            r.text,
        )
        for r in rows
    ]


def test_thread_matches_hand_computed_turns(spark):
    question = "How do I mend a kettle? It leaks at the seam.\n\nThanks."
    texts = {
        1: question,
        2: "On Monday, Ada wrote:\n> how do I MEND\n> a kettle?\n\nUse solder. Thanks.",
        3: "Is solder safe?\r\n\r\nBo writes:\r\n> > How do I mend a kettle?\r\n>\r\n> Use solder.",
        4: ">It leaks at the seam.\nBuy a new one.\n> Thanks.\nReally.",
        5: ">> Is solder safe?\n> This message never arrived.\nAgreed.",
        6: "> Something from a book.\nShe wrote: nothing.",
        8: "",
        9: ">>> Buy a new one.\nI did.",
    }
    rows = [("kettles", sent, "user", text) for sent, text in texts.items()]
    rows.append(("cups", 7, "user", "> Use solder.\nNo."))
    expected = [
        (1, None, None, 1, 0, question),
        (2, 1, 1, 1, 1, "Use solder. Thanks."),
        (3, 2, 1, 1, 2, "Is solder safe?"),
        (4, 1, 1, 4, 0, "Buy a new one.\nReally."),
        (5, 3, 2, 1, 3, "Agreed."),
        (6, None, None, 6, 0, "She wrote: nothing."),
        (7, None, None, 7, 0, "No."),
        (8, None, None, 8, 0, ""),
        (9, 4, 3, 4, 1, "I did."),
    ]
    assert_same_rows(
        collect_turns(spark.createDataFrame(rows, MESSAGES_SCHEMA)), expected
    )


def test_full_quotes_disambiguate_identical_bodies_without_sentence_matching(
    spark, monkeypatch
):
    monkeypatch.delattr(quotations, "_sentence_links")
    texts = [
        "Please restart it.",
        "> please\n> RESTART it.\nDone.",
        ">> Please restart it.\n> Done.\nNow clear the cache.",
        ">> Done.\n> Now clear the cache.\nDone.",
        ">> Now clear the cache.\n> Done.",
        ">> Done.\n>\nYour message was empty.",
    ]
    rows = [("t", sent, "user", text) for sent, text in enumerate(texts)] * 2
    bodies = ["Done.", "Now clear the cache.", "Done.", "", "Your message was empty."]
    expected = [(0, None, None, 0, 0, texts[0])] + [
        (n, n - 1, 1, 0, n, body) for n, body in enumerate(bodies, 1)
    ]
    assert_same_rows(
        collect_turns(spark.createDataFrame(rows, MESSAGES_SCHEMA).coalesce(2)),
        expected,
    )


def test_handles_long_reply_chain_with_shared_footer(spark, large_data_plans):
    footer = (
        "Sent from my made-up telephone, so please excuse the brevity of this message."
    )
    rows = [
        ("t", n, "user", f"> Point {n - 1}.\n> {footer}\nPoint {n}. {footer}")
        for n in range(70)
    ]
    turns = build_conversations(
        spark.createDataFrame(rows[::-1], MESSAGES_SCHEMA).coalesce(2)
    )
    chats = sorted(to_chat_format(turns, max_turns=32).collect())
    assert [len(chat.messages) for chat in chats] == [32, 32, 6]
    assert [turn.content for chat in chats for turn in chat.messages] == [
        f"Point {n}. {footer}" for n in range(70)
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(18), 30_000)
    reply = (None, 2, None, f"> {long_text[-200:].splitlines()[-1]}\nToo long.")
    rows = [
        (None, 1, None, long_text),
        reply,
        reply,
        ("t", 3, "user", None),
        ("t", 4, "user", ""),
        (None,) * 4,
    ]
    rows += [
        ("t", 5, "a", "> Pong.\nPing."),
        ("t", 5, "b", "> Ping.\nPong."),
        ("t", 6, "c", "> Ping."),
    ]
    expected = [
        (1, None, None, 1, 0, long_text),
        (2, 1, 1, 1, 1, "Too long."),
        (6, 5, 1, 5, 1, ""),
    ]
    expected += [(sent, None, None, sent, 0, "") for sent in (3, 4, None)]
    expected += [(5, None, None, 5, 0, text) for text in ("Ping.", "Pong.")]
    assert_same_rows(
        collect_turns(
            with_conflicting_columns(spark.createDataFrame(rows, MESSAGES_SCHEMA))
        ),
        expected,
    )


def test_handles_empty_input(spark):
    assert to_chat_format(
        build_conversations(spark.createDataFrame([], MESSAGES_SCHEMA))
    ).isEmpty()
