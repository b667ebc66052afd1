"""Test thread reconstruction from quoted text alone. All messages are synthetic."""

import random
import re
import textwrap

from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import prose, with_conflicting_columns
from tests.making import make_df
from tillflow.llm.quotations import link_conversations, parse_quote_levels

MESSAGE_SCHEMA = (
    "message_id bigint, board string, sent_at int, author string, text string"
)


def quoted(text: str) -> str:
    return "On Monday, Kim wrote:\n" + textwrap.indent(text, "> ", lambda _: True)


def test_parses_nested_quote_levels(spark):
    text = "Kim wrote:\r\n\r\n> Lee schrieb am Montag:\r\n"
    text += "> > old\r\n >>>older\r\n>new\r\nI said:\r\na > b"
    levels_df = parse_quote_levels(make_df(spark, "text string", (text,))).selectExpr(
        "inline(levels)"
    )
    trimmed_df = levels_df.selectExpr("level", r"btrim(text, ' \n')")
    assert_rows(trimmed_df, (0, "I said:\na > b"), (1, "new"), (2, "old"), (3, "older"))


def test_links_conversations_by_quoted_text(spark):
    rng = random.Random(17)
    bodies = [prose(rng, 30) + "." for _ in range(900)]
    bodies[0] += "\n\n" + prose(rng, 20_000).replace(" ", "\n")
    first_paragraph = bodies[0].partition("\n\n")[0]
    rewrapped = textwrap.fill(bodies[1].upper(), 40)
    cases = {
        0: (None, bodies[0]),
        1: (0, f"{quoted(first_paragraph)}\n\n{bodies[1]}"),
        2: (1, f"{bodies[2]}\n{quoted(f'{quoted(first_paragraph)}\n{rewrapped}')}"),
        3: (2, bodies[3]),
        4: (3, f"{quoted(f'{quoted(bodies[2])}\n{bodies[3]}')}\n{bodies[4]}"),
        5: (None, f"{quoted('Nobody here has said this.')}\n{bodies[5]}"),
        6: (None, f"{quoted(bodies[7])}\n{bodies[6]}"),
        7: (6, f"{quoted(bodies[6])}\n{bodies[7]}"),
        **{n: (n - 1, f"{quoted(bodies[n - 1])}\n{bodies[n]}") for n in range(8, 20)},
        **{n: (1, f"{quoted(bodies[1])}\n{bodies[n]}") for n in range(20, 900)},
    }
    rows = [(n, None, min(n, 20), "kim", text) for n, (_, text) in cases.items()]
    expected, last_turn_by_root = {}, {}
    for n, (parent, _) in cases.items():
        root, depth = (
            (n, 0) if parent is None else (expected[parent][0], expected[parent][1] + 1)
        )
        expected[n] = root, depth, n, parent, bodies[n]
    expected_rows = []
    for root, *rest in sorted(expected.values()):
        last_turn_by_root[root] = last_turn_by_root.get(root, -1) + 1
        expected_rows.append((root, last_turn_by_root[root], *rest))

    edge_cases = [
        rows[1],
        (901, "other", 99, None, quoted(bodies[1])),
        (None, None, None, None, None),
    ]
    linked_df = link_conversations(
        with_conflicting_columns(make_df(spark, MESSAGE_SCHEMA, *rows, *edge_cases))
    )
    assert not re.search("Python|Arrow", get_physical_plan(linked_df))
    actual_df = linked_df.select(
        "conversation_id", "turn", "depth", "message_id", "parent_id", "text"
    )
    assert_rows(
        actual_df,
        *expected_rows,
        (901, 0, 0, 901, None, ""),
        (None, 0, 0, None, None, ""),
    )
