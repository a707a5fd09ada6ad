"""Tests for reconstructing reply trees from quoted text. All messages are synthetic."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from staffgauge.llm.chats import build_conversations, link_quotes
from tests.llm.corpora import generate_text, with_colliding_columns
from tests.support import assert_same_rows, make_df, collect_rows

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def quote_lines(text: str) -> str:
    return "".join(f"> {line}\n" for line in text.split("\n"))


def test_reconstructs_random_reply_trees(spark, planned_as_large):
    rng, rows, expected = Random(0), [], {}
    for conv_id, size in enumerate([1, 2, 9, 9, 40, 150]):
        texts = {}
        messages = {}
        replies = defaultdict(list)
        for turn in range(size):
            parent = (
                rng.choice([None, *[turn - 1] * 6, *rng.choices(range(turn), k=3)])
                if turn
                else None
            )
            body = f"{generate_text(rng, 8)}\n\n{generate_text(rng, 8)}"
            texts[turn] = (
                body
                if parent is None
                else f"On Monday, someone wrote:\n{quote_lines(texts[parent])}{body}"
            )
            messages[turn] = (turn, parent, body)
            replies[parent].append(turn)
            rows.append((conv_id, turn, "user", texts[turn]))
        expected[conv_id], stack = [], replies[None]
        while stack:
            expected[conv_id].append(messages[stack[0]])
            stack = replies[stack[0]] + stack[1:]

    actual = defaultdict(list)
    parts_df = build_conversations(
        make_df(spark, MESSAGES_SCHEMA, rng.sample(rows, len(rows))), part_messages=64
    )
    for row in parts_df.orderBy("conv_id", "part").collect():
        assert row.n_messages == len(row.messages) <= 64
        assert row.messages[0].position == len(actual[row.conv_id])
        actual[row.conv_id] += [
            (message.turn, message.reply_to, message.body) for message in row.messages
        ]
    assert actual == expected


def brute_force_links(texts: dict[int, str]) -> list[tuple]:
    """Return (turn, parent, body) per message by scanning all earlier messages. Assumes no code or attribution lines."""
    history, links = {}, []
    for turn, text in sorted(texts.items()):
        quoted_chars, body, unquoted_lines = Counter(), [], []
        for line in text.split("\n"):
            depth, normalized = re.match("[> ]*", line)[0].count(">"), re.sub(
                "[> ]", "", line.lower()
            )
            words = re.findall(r"\w+", line.lower())
            width = max(width for width in (1, 2, 4, 8) if width <= len(words))
            ngrams = [
                words[min(i, len(words) - width) :][:width]
                for i in range(0, len(words), width)
            ]
            line_matches = [
                prev_turn
                for prev_turn, (lines, _) in history.items()
                if normalized in lines
            ]
            ngram_matches = [
                (
                    [
                        t
                        for t, (_, all_words) in history.items()
                        if f" {' '.join(g)} " in all_words
                    ],
                    g,
                )
                for g in ngrams
            ]
            matches = (
                [(line_matches, normalized)]
                if line_matches
                else [(turns, "".join(ngram)) for turns, ngram in ngram_matches]
            )
            for turns, passage in matches if depth else []:
                quoted_chars[depth, max(turns, default=None)] += len(passage)
            unquoted_lines += [(normalized, words)] * (depth == 0)
            body += [line] * (depth == 0 or not all(turns for turns, _ in matches))
        history[turn] = {
            normalized for normalized, _ in unquoted_lines
        }, f" {' '.join(word for _, words in unquoted_lines for word in words)} "
        candidates = [
            (-depth, length, parent)
            for (depth, parent), length in quoted_chars.items()
            if parent is not None
        ]
        links.append(
            (turn, max(candidates)[2] if candidates else None, "\n".join(body))
        )
    return links


def test_links_for_partial_repeated_and_altered_quotes_match_brute_force(
    spark, planned_as_large
):
    rng, rows, expected = Random(1), [], []
    for conv_id, (size, last_turn) in enumerate(
        [(6, 6), (30, 30), (80, 5000), (40, 10**9)]
    ):
        lines, texts = [generate_text(rng, 5)], {}
        for turn in sorted(rng.sample(range(-3, last_turn), size)):
            quotes = []
            for words in (
                line.split() for line in rng.choices(lines, k=rng.randrange(4))
            ):
                excerpt = words[rng.randrange(len(words)) :][: rng.randint(1, 12)]
                quote = " ".join(
                    rng.choice([words, words, excerpt, excerpt, [*words, "altered"]])
                )
                quotes.append(
                    rng.choice(["> ", ">", "> > "]) + rng.choice([quote, quote.upper()])
                )
            lines += [f"{generate_text(rng, rng.randint(1, 25))}.", rng.choice(lines)]
            texts[turn] = "\n".join(rng.sample(quotes + lines[-2:], len(quotes) + 2))
        rows += [(conv_id, turn, "user", text) for turn, text in texts.items()]
        expected += [(conv_id, *link) for link in brute_force_links(texts)]
    linked_df = link_quotes(make_df(spark, MESSAGES_SCHEMA, rows + rows[::7]))
    assert_same_rows(linked_df.select("conv_id", "turn", "reply_to", "body"), expected)


def test_resolves_parent_and_body_across_quote_styles(spark):
    def expect_unchanged(text: str) -> tuple:
        return text, None, text

    cases = {
        0: (
            "Shall we meet\non Friday?\n\nBring the keys.",
            None,
            "Shall we meet\non Friday?\n\nBring the keys.",
        ),
        1: ("> shall  WE\n> meet on friday?\nRewrapped.", 0, "Rewrapped."),
        2: (
            "On top.\r\n\r\nAnn schrieb am Montag:\r\n\r\n>> Bring the keys.\r\n> Rewrapped.",
            1,
            "On top.",
        ),
        3: (
            "> On top.\nShort.\n> Bring the keys.\nLonger quote.",
            0,
            "Short.\nLonger quote.",
        ),
        4: (
            "> Nobody said this.\n> > On top.\nInner one known.",
            2,
            "> Nobody said this.\nInner one known.",
        ),
        5: expect_unchanged(
            "Bo wrote:\n> Said later.\n>\n> Said elsewhere.\nAs I wrote:\n1 > 0"
        ),
        6: expect_unchanged("Said later.\nWhich port? Call print(1) if 5 is needed."),
        7: expect_unchanged("Try this:\n>>> print(1)\n1\nand\n>= 5 is needed"),
        8: (
            "> which port\n```\n> Said later.\n```\n> Said later.\n8080",
            6,
            "```\n> Said later.\n```\n8080",
        ),
        9: expect_unchanged("Bring the keys."),
        10: (
            f"Ann wrote {'at length ' * 50}:\n> Bring the keys.\nThe latest one.",
            9,
            "The latest one.",
        ),
        11: (
            "That is wrong. Ann wrote:\n> The latest one.",
            10,
            "That is wrong. Ann wrote:",
        ),
    }
    rows = [(1, turn, "user", text) for turn, (text, *_) in cases.items()] + [
        (2, 0, "user", "Said elsewhere.")
    ]
    linked_df = link_quotes(make_df(spark, MESSAGES_SCHEMA, rows)).filter("conv_id = 1")
    assert_same_rows(
        linked_df.select("turn", "reply_to", "body"),
        [(turn, *rest) for turn, (_, *rest) in cases.items()],
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {number}" for number in range(20_000))
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, 2, "user", "hi"),
        (1, 2, "user", "hi"),
    ]
    rows += [
        (None, 0, "user", long_text),
        (None, 1, "bot", f"{quote_lines(long_text)}ok"),
        (2, 0, "a", ""),
        (2, 0, "b", ""),
    ]
    conversations_df = build_conversations(
        with_colliding_columns(make_df(spark, MESSAGES_SCHEMA, rows), "id", "body"),
        template="%s:%s;",
    )
    actual = dict(collect_rows(conversations_df.select("conv_id", "text")))
    assert actual.pop(2) in ("a:;b:;", "b:;a:;")
    assert actual == {
        1: "user:hi;unknown:;user:last;",
        None: f"user:{long_text};bot:ok;",
    }


def test_handles_empty_input(spark):
    assert collect_rows(build_conversations(make_df(spark, MESSAGES_SCHEMA, []))) == []


def test_rejects_zero_messages_per_part(spark):
    with pytest.raises(ValueError, match="at least one message"):
        build_conversations(make_df(spark, MESSAGES_SCHEMA, []), part_messages=0)
