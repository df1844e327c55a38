"""Tests for reply linking and conversation formatting. All messages are synthetic."""

from random import Random

from pyspark.sql import functions as F

from payrisk.llm import jobs
from payrisk.llm.quotations import format_conversations, link_replies
from payrisk.sources.tables import create_local_df
from tests.llm.corpus import prose
from tests.support import collect_records

QUESTION = "Which tent should we bring? The forecast says heavy rain on Saturday."
THREAD = [
    QUESTION,
    "On Monday, Kim wrote:\n> The forecast says HEAVY\n> rain on Saturday.\n\nThen we take the big green one.",
    "Did anyone book the campsite yet?",
    "> > Which tent should we bring?\n> Then we take the big green one.\nThat one leaks, and 2 > 1.",
    "I can patch it tonight.",
    "Not yet.\r\n\r\n> Words from some other list entirely.\r\n>> Did anyone book the campsite yet?\r\n",
]


def create_messages_df(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.withColumns(
        {name: F.lit("theirs") for name in ("position", "number", "parent", "thread")}
    )


def get_sorted_messages(linked_rows, conv_id) -> list[dict]:
    return sorted(
        (row for row in linked_rows if row["conv_id"] == conv_id),
        key=lambda row: row["position"],
    )


def test_handles_partial_rewrapped_and_nested_quotations_and_edge_cases(spark):
    long_text = prose(Random(0), 20_000)
    edge_cases = [
        (None, None, None, "> " + QUESTION),
        (None, 0, "b", None),
        *[(None, 0, "a", QUESTION)] * 2,
    ]
    edge_cases += [
        (2, 0, "a", "> " + QUESTION),
        (2, 1, "a", long_text + ". The very last words."),
        (2, 2, "b", ""),
    ]
    edge_cases += [
        (2, 3, "b", "> the very last words"),
        (3, 1, "b", None),
        *[(3, 0, "a", "Hello")] * 3,
    ]
    messages_df = create_messages_df(
        spark, [*((1, n, "user", text) for n, text in enumerate(THREAD)), *edge_cases]
    )
    linked_rows = collect_records(link_replies(messages_df))

    assert [
        (row["turn"], row["quoted_turn"], row["quote_level"], row["text"])
        for row in get_sorted_messages(linked_rows, 1)
    ] == [
        (0, None, None, QUESTION),
        (1, 0, 1, "Then we take the big green one."),
        (2, None, None, THREAD[2]),
        (5, 2, 2, "Not yet."),
        (3, 1, 1, "That one leaks, and 2 > 1."),
        (4, None, None, THREAD[4]),
    ]
    assert [row["quoted_turn"] for row in get_sorted_messages(linked_rows, 2)] == [
        None,
        None,
        None,
        1,
    ]
    parts = sorted(
        collect_records(format_conversations(messages_df, part_messages=2)),
        key=lambda row: row["part"],
    )

    def select_parts(conv_id, *columns: str) -> list[tuple]:
        return [
            tuple(row[name] for name in columns)
            for row in parts
            if row["conv_id"] == conv_id
        ]

    assert select_parts(None, "part", "turns", "n_quoting", "transcript") == [
        (0, [0, 0], 0, f"<|a|>\n{QUESTION}\n<|b|>\n"),
        (1, [None], 1, "<|unknown|>\n"),
    ]
    assert select_parts(1, "turns", "quoted_turns") == [
        ([0, 1], [None, 0]),
        ([2, 5], [None, 2]),
        ([3, 4], [1, None]),
    ]
    assert select_parts(1, "transcript")[1] == (
        f"<|user|>\n{THREAD[2]}\n<|user|>\nNot yet.",
    )
    assert select_parts(3, "part", "n_messages", "transcript") == [
        (0, 2, "<|a|>\nHello\n<|b|>\n")
    ]


def test_large_branching_thread_is_ordered_depth_first(spark, as_if_large):
    random = Random(1)
    parents = {
        n: random.choice([0, n - 1, max(0, n - 2), random.randrange(n)])
        for n in range(1, 150)
    }
    rows = [
        (1, n, "user", f"> This is message {parent}.\nThis is message {n}.")
        for n, parent in parents.items()
    ]

    def traverse(turn: int) -> list[int]:
        return [
            turn,
            *(
                descendant
                for reply, parent in parents.items()
                if parent == turn
                for descendant in traverse(reply)
            ),
        ]

    linked_rows = get_sorted_messages(
        collect_records(
            link_replies(
                create_messages_df(spark, [(1, 0, "user", "This is message 0."), *rows])
            )
        ),
        1,
    )
    assert [(row["position"], row["turn"]) for row in linked_rows] == list(
        enumerate(traverse(0), 1)
    )


def test_job_preserves_all_messages(spark, small_dir):
    conversations = collect_records(jobs.reply_ordered_conversations(spark, small_dir))
    assert (
        sum(row["n_messages"] for row in conversations)
        == jobs.read_texts(spark, small_dir, "conversations").count()
    )
    assert all(row["turns"] == sorted(row["turns"]) for row in conversations)


def test_empty_input(spark):
    assert (
        link_replies(create_messages_df(spark, [])).isEmpty()
        and format_conversations(create_messages_df(spark, [])).isEmpty()
    )
