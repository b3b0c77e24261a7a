"""Tests for quotation-based reply threading. All messages and authors are synthetic."""

import random
from collections import Counter

from railtally.llm import jobs
from railtally.llm.quotations import build_reply_threads
from tests.compare import assert_rows
from tests.llm import corpora
from tests.plans import plan_of

MESSAGE_SCHEMA = (
    "message_id long, topic string, sent int, author string, text string, node int"
)
QUESTION = "Is the night train still running?\nI could not find it in the timetable."


def test_reconstructs_threads_and_strips_quotations(spark):
    rewrapped = "Today, Kim wrote:\r\n> is the NIGHT train\r\n> still running?\r\n\r\nOn Fridays."
    rows = [
        (50, "t", 1, "kim", QUESTION),
        (40, "t", 2, "lee", rewrapped),
        (
            30,
            "t",
            3,
            "kim",
            ">> Is the night train still running?\n> On Fridays.\nGood, 2 > 1.",
        ),
        (
            20,
            "t",
            4,
            "max",
            "Look:\n > I could not find it in the timetable.\nPage nine.",
        ),
        (10, "t", 5, "ola", "> > Page nine.\n> A lost message.\nAgreed."),
        (60, "other", 6, "pat", "> On Fridays.\nWrong list."),
        (70, "t", 0, "sam", "> Agreed.\nAgreed."),
        (1, None, None, None, "ls -l\ncd home\nexit"),
        (2, None, None, None, "> cd home\nWhy"),
        (None, None, 9, None, "> why"),
        *[(3, None, 9, None, None)] * 2,
        (4, "long", 1, None, "Very long. " * 20_000),
        (5, "long", 2, None, ">" * 5000 + " very long"),
    ]
    threads_df = build_reply_threads(corpora.create_df(spark, MESSAGE_SCHEMA, rows))
    assert "Python" not in plan_of(threads_df)
    assert_rows(
        threads_df.drop("topic", "sent", "author"),
        [
            (50, QUESTION, None, None, 50, 0, 0),
            (40, "On Fridays.", 50, 1, 50, 1, 1),
            (20, "Look:\nPage nine.", 50, 1, 50, 1, 2),
            (30, "Good, 2 > 1.", 40, 1, 50, 2, 3),
            (10, "Agreed.", 20, 2, 50, 2, 4),
            (60, "Wrong list.", None, None, 60, 0, 0),
            (70, "Agreed.", None, None, 70, 0, 0),
            (1, "ls -l\ncd home\nexit", None, None, 1, 0, 0),
            (2, "Why", 1, 1, 1, 1, 1),
            (None, "", 2, 1, 1, 2, 2),
            (3, "", None, None, 3, 0, 0),
            (4, "Very long. " * 20_000, None, None, 4, 0, 0),
            (5, "", 4, 5000, 4, 1, 1),
        ],
    )


def test_resolves_root_and_depth_in_deep_thread(spark):
    rows = [(n, "t", n, None, f"> Step {n - 1}.\nStep {n}.") for n in range(70)]
    threads_df = build_reply_threads(corpora.create_df(spark, MESSAGE_SCHEMA, rows))
    positions_df = threads_df.select("message_id", "conversation_id", "depth")
    assert_rows(positions_df, [(n, 0, n) for n in range(70)])


def test_handles_skew_from_heavily_quoted_passage_and_message(spark, cluster_like):
    rows = [(0, "t", 0, None, "The opening post.\nKind regards.")]
    parents = {n: 0 if n % 2 else n - 1 for n in range(1, 400)}
    for n, parent in parents.items():
        quoted = f"Remark number {parent}." if parent else "The opening post."
        text = f"> {quoted}\n> Kind regards.\nRemark number {n}.\nKind regards."
        rows.append((n, "t", n, None, text))
    threads_df = build_reply_threads(corpora.create_df(spark, MESSAGE_SCHEMA, rows))
    expected_order = [0, *range(1, 400, 2), *range(2, 400, 2)]
    assert_rows(
        threads_df.select("message_id", "parent_id", "conversation_id", "reply_order"),
        [(n, parents.get(n), 0, position) for position, n in enumerate(expected_order)],
    )


def test_quote_of_repeated_passage_links_to_latest_preceding_source(spark):
    texts = [
        "> Yes.",
        "Yes.",
        "Yes.",
        "> Yes.\nYes.",
        "> Yes.",
        "Yes.",
        "> Yes.\n> Yes.",
    ]
    texts += ["Why not.", "> Why not.\n" + "> Yes.\n" * 5]
    rows = [(n, "t", n, None, text) for n, text in enumerate(texts)]
    threads_df = build_reply_threads(corpora.create_df(spark, MESSAGE_SCHEMA, rows * 2))
    parents = [None, None, None, 2, 3, None, 5, None, 7]
    assert_rows(threads_df.select("message_id", "parent_id"), enumerate(parents))


def test_preserves_unquoted_text_and_code_and_links_partial_and_symbol_quotes(spark):
    complaint = "Refund my 300 euros today. That is not what your agent said:"
    code = "Try this:\n```\nKim wrote:\n>>> 1+1\n2\n```"
    header = "On Mon, 5 May 2025 at 9:05 pm, Kim A. Example <kim@mail.test> wrote:"
    cases = [
        ("The night train leaves from platform four at nine.", ..., None),
        (f"{complaint}\n> from platform four", complaint, 0),
        (code, ..., None),
        (":-) !!!", ..., None),
        (f"{header}\n> :-) !!!\nSame.", "Same.", 3),
        ("lee writes:\n> Try this:\n```\nnever closed\n> gone", "```\nnever closed", 2),
        (
            "> Another night train leaves from somewhere else entirely.\nNo.",
            "No.",
            None,
        ),
    ]
    rows = [(n, None, n, None, text) for n, (text, *_) in enumerate(cases)]
    threads_df = build_reply_threads(corpora.create_df(spark, MESSAGE_SCHEMA, rows))
    assert_rows(
        threads_df.select("message_id", "text", "parent_id"),
        [
            (n, text if cleaned is ... else cleaned, parent)
            for n, (text, cleaned, parent) in enumerate(cases)
        ],
    )


def test_job_matches_brute_force_search_of_preceding_turns(spark, tmp_path):
    rng, rows, expected = random.Random(4), [], []
    sentences = [f"Point {'x' * n}." for n in range(1, 30)]
    for conv_id in range(12):
        source_turns, positions = {}, []
        for turn in range(25):
            unquoted = rng.sample(sentences, 2)
            quotes = [
                (rng.randint(1, 2), s) for s in rng.sample(sentences, rng.randint(0, 4))
            ]
            lines = [
                f"{'>' * level} {sentence}" for level, sentence in quotes
            ] + unquoted
            rows.append((conv_id, turn, "user", "\n".join(lines)))
            weights = Counter()
            for level, sentence in (
                quote for quote in quotes if quote[1] in source_turns
            ):
                weights[level, source_turns[sentence]] += len(sentence) - 2
            _, parent = max(
                weights, key=lambda k: (-k[0], weights[k], k[1]), default=(0, None)
            )
            root, depth = (turn, -1) if parent is None else positions[parent]
            positions.append((root, depth + 1))
            expected.append(
                (conv_id, turn, "\n".join(unquoted), parent, root, depth + 1)
            )
            source_turns |= dict.fromkeys(unquoted, turn)
    actual = jobs.quotation_threads(
        spark, corpora.write(tmp_path, conversations=rows)
    ).collect()
    turns_by_id = {row.message_id: row.turn for row in actual}
    assert len(turns_by_id) == len(rows)
    links = (
        (turns_by_id.get(r.parent_id), turns_by_id[r.conversation_id], r.depth)
        for r in actual
    )
    assert_rows(
        [(r.conv_id, r.turn, r.text, *link) for r, link in zip(actual, links)], expected
    )
