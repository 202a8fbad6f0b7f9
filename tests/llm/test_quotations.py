"""Tests for quote-based conversation threading. All messages are synthetic."""

from pyspark.sql.functions import lit

from jobtide.llm.quotations import build_conversations
from tests.rows import make_df, collect_sorted_tuples

MESSAGES_SCHEMA = "message_id bigint, sent_at bigint, role string, text string"
QUESTION = "How do I sort a very large table? It has a billion rows."
ANSWER = "Partition it by range first."


def test_links_replies_by_truncated_rewrapped_and_nested_quotes(spark, capsys):
    messages = [
        (9, 1, "user", QUESTION),
        (
            8,
            2,
            "assistant",
            f"On Monday, someone wrote:\r\n> HOW do I sort a\r\n>  very large table?\r\n\r\n{ANSWER}",
        ),
        (7, 3, "user", f"Thanks!\n> {ANSWER}\n> > {QUESTION}"),
        (
            6,
            4,
            "assistant",
            f"> A reply that has been lost.\n>> {QUESTION}\nNo.\n> It went on a while.\n  Still no.",
        ),
        (5, 5, "assistant", "> Thanks!\nYou are welcome."),
        (4, 6, "user", "> Something that nobody ever said.\nIs 2 > 1?"),
        (3, 0, "user", f"> {QUESTION}\nQuoted before it was asked."),
    ]
    conversations = build_conversations(make_df(spark, MESSAGES_SCHEMA, messages))

    assert collect_sorted_tuples(conversations) == [
        (3, 0, 3, None, 0, None, "user", "Quoted before it was asked."),
        (4, 0, 4, None, 0, None, "user", "Is 2 > 1?"),
        (9, 0, 9, None, 0, None, "user", QUESTION),
        (9, 1, 8, 9, 1, 1, "assistant", ANSWER),
        (9, 2, 7, 8, 2, 1, "user", "Thanks!"),
        (9, 3, 6, 9, 1, 2, "assistant", "No.\n  Still no."),
        (9, 4, 5, 7, 3, 1, "assistant", "You are welcome."),
    ]
    conversations.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow", "Pandas")
    )


def test_handles_deep_reply_chain_and_high_fan_out(spark):
    reply_chain = [
        (
            n,
            n,
            "user",
            f"This is message number {n}.\n> This is message number {n - 1}.",
        )
        for n in range(70)
    ]
    root_replies = [
        (n, n, "user", "Me too.\n> This is message number 0.")
        for n in range(70, 12_000)
    ]
    conversations = build_conversations(
        make_df(spark, MESSAGES_SCHEMA, reply_chain + root_replies)
    )
    assert collect_sorted_tuples(
        conversations, "conversation_id", "turn", "message_id", "depth"
    ) == [(0, n, n, n if n < 70 else 1) for n in range(12_000)]


def test_handles_edge_case_messages(spark):
    long_text = "word " * 100_000 + "end"
    messages = [
        *[(1, None, None, long_text)] * 2,
        (2, 5, "user", f"{ANSWER}\n> {long_text}"),
        (3, 5, "user", f"> {ANSWER}"),
        (3, 4, "user", "An earlier row with the same id."),
        (4, 5, "user", None),
        (5, 5, "user", f"{QUESTION}\n> {QUESTION}\n" + ">\n" * 5_000 + ">" * 5_000),
        (None, 1, "user", QUESTION),
    ]
    conflicting_columns = dict.fromkeys(
        ["level", "hash", "lines", "turn", "root", "depth", "block"], lit("clash")
    )
    conversations = build_conversations(
        make_df(spark, MESSAGES_SCHEMA, messages).withColumns(conflicting_columns)
    )

    assert collect_sorted_tuples(
        conversations, "message_id", "parent_id", "turn", "role", "text"
    ) == [
        (1, None, 0, None, long_text),
        (2, 1, 1, "user", ANSWER),
        (3, 2, 2, "user", ""),
        (4, None, 0, "user", ""),
        (5, None, 0, "user", QUESTION),
    ]
    assert build_conversations(make_df(spark, MESSAGES_SCHEMA, [])).isEmpty()
