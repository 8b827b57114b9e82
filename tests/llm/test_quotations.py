"""Tests for quote-based reply linking. All messages are synthetic."""

import random

from barcast.llm.quotations import build_conversations, link_replies
from barcast.llm.tables import TABLES
from tests.llm.samples import get_executed_plan, text, with_colliding_columns
from tests.samples import make_dataframe, collect_records

THREAD = [
    "Which trail is best in May? I walk slowly.\nThanks.",
    "> Which trail is\n> best in MAY?\n\nThe lake loop.\nThanks.",
    "On Monday, Kim wrote:\n\n> I walk slowly.\r\nThen avoid the ridge.",
    "Sam wrote:\n> Kim wrote:\n>> Which trail is best in May? I walk slowly.\n> The lake loop.\n"
    "How long is it?\n > Thanks.\nAnd is 2 > 1 here?",
    "> Nobody here wrote this.\nAs the guide said:\nthree hours.",
]


def make_messages(spark, rows):
    return make_dataframe(spark, rows, TABLES["conversations"])


def get_turn_numbers(conversations):
    return sorted([turn["turn"] for turn in row["messages"]] for row in conversations)


def test_links_thread_with_nested_partial_and_rewrapped_quotes(spark, either_join):
    rows = [(1, 10 * i, "user", body) for i, body in enumerate(THREAD)]
    rows.append((2, 50, "user", "> The lake loop.\nElsewhere."))
    replies_df = link_replies(make_messages(spark, rows))
    actual_df = replies_df.select(
        "parent.turn", "by_quote", "quote_depth", "body"
    ).orderBy("message")
    assert actual_df.collect() == [
        (None, False, 0, THREAD[0]),
        (0, True, 1, "The lake loop.\nThanks."),
        (0, True, 1, "Then avoid the ridge."),
        (10, True, 2, "How long is it?\nAnd is 2 > 1 here?"),
        (30, False, 1, "As the guide said:\nthree hours."),
        (None, False, 1, "Elsewhere."),
    ]
    conversations_df = build_conversations(replies_df)
    assert get_turn_numbers(collect_records(conversations_df)) == [
        [0, 10, 30, 40],
        [20],
        [50],
    ]
    assert get_turn_numbers(
        collect_records(conversations_df.filter("replies_to_turn = 0"))
    ) == [[20]]
    assert "Python" not in get_executed_plan(replies_df) + get_executed_plan(
        conversations_df
    )


def test_links_rewrapped_quote_of_text_without_spaces(spark):
    bodies = [
        "五月はどの道が良いですか",
        "\t Not > quoted.",
        "\t>五月はどの\r> 道が良いですか\r湖",
    ]
    rows = [(1, i, "user", body) for i, body in enumerate(bodies)]
    replies_df = link_replies(make_messages(spark, rows)).orderBy("message")
    assert replies_df.select(
        "parent.turn", "by_quote", "quote_depth", "body"
    ).collect() == [
        (None, False, 0, bodies[0]),
        (0, False, 0, "Not > quoted."),
        (0, True, 1, "湖"),
    ]


def test_reconstructs_random_reply_tree_from_quotes(spark):
    rng = random.Random(0)
    body_by_turn = {0: text(0, 8)}
    chains = [[0]]
    for i in range(1, 120):
        turn, parent = 30_000 * i, rng.choice(list(body_by_turn)[-6:])
        quoted = "".join(f"> {line}\n" for line in body_by_turn[parent].split("\n"))
        body_by_turn[turn] = quoted + text(turn, 8)
        parent_chain = next((chain for chain in chains if chain[-1] == parent), None)
        chains.append([turn]) if parent_chain is None else parent_chain.append(turn)
    rows = [(1, turn, "user", body) for turn, body in body_by_turn.items()]
    conversations = collect_records(
        build_conversations(link_replies(make_messages(spark, rows)))
    )
    assert get_turn_numbers(conversations) == sorted(chains)
    all_turns = [turn for row in conversations for turn in row["messages"]]
    assert all(turn["content"] == text(turn["turn"], 8) for turn in all_turns)


def test_splits_long_conversation_without_quotes_into_parts(spark):
    turn_numbers = [1000 * i for i in range(-100, 200)]
    replies_df = link_replies(
        make_messages(spark, [(1, turn, "user", "Yes.") for turn in turn_numbers])
    )
    parts = collect_records(build_conversations(replies_df), "part")
    assert [row["n_turns"] for row in parts] == [128, 128, 44]
    assert (
        sum(get_turn_numbers(parts), []) == turn_numbers
        and len({row["conversation_id"] for row in parts}) == 1
    )


def test_edge_case_rows(spark):
    long_body = "".join(f"Line {i}.\n> quote\n" for i in range(20_000))
    rows = [(1, None, None, None), (1, 0, "a", ""), (1, 0, "a", ""), (1, 1, "b", "x")]
    rows += [
        (1, 1, "b", "y"),
        (None, 0, "a", long_body),
        (None, 5, "b", "> Line 19999."),
    ]
    replies_df = link_replies(
        with_colliding_columns(make_messages(spark, rows), "message", "lines", "body")
    )
    null_thread, main, branch = collect_records(
        build_conversations(replies_df), "thread", "replies_to_turn"
    )
    unquoted_text = "\n".join(f"Line {i}." for i in range(20_000))
    assert [turn["content"] for turn in null_thread["messages"]] == [unquoted_text, ""]
    assert null_thread["n_quote_links"] == 1
    first_turns = [tuple(turn.values()) for turn in main["messages"][:2]]
    assert first_turns == [(None, None, ""), (0, "a", "")]
    assert {turn["content"] for turn in main["messages"][2:] + branch["messages"]} == {
        "x",
        "y",
    }


def test_empty_table(spark):
    assert build_conversations(link_replies(make_messages(spark, []))).collect() == []
