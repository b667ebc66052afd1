"""Reconstruct email and forum threads from quoted text, using only Spark SQL.

1. The number of leading ``>`` markers is a line's quote *level*. Level 0 is the author's own text.
2. Each level is split into sentences, which are normalised and hashed, so a quotation still
   matches after being rewrapped or trimmed.
3. A sentence's *original* is the earliest message on the board that contains it at level 0. Each
   level is linked to the original that accounts for the largest share of its text.
4. A message's parent is the original of its outermost linked level. Deeper levels identify that
   parent's ancestors, which links messages that contain no quotations themselves.
5. Pointer doubling computes each message's root and depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.frames import row_count
from tillflow.operators.joins import skew_lookup_join
from tillflow.operators.sequences import slice_by_range, with_sum_before
from tillflow.storage.scratch import IterationWorkspace, Workspace, materialize

QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)*+"

# Attribution line that email clients add above a quotation (English, German, French and Spanish).
ATTRIBUTION_PATTERN = (
    r"(?:wrote|writes|said|schrieb\b.{0,200}|a écrit|escribió)[  ]?:\s*$"
)

SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s|[。！？]|\n[ \t]*+\n"
NON_WORD_PATTERN = r"[^\p{L}\p{N}]++"


def link_conversations(
    messages: DataFrame, min_overlap_ratio: float = 0.3
) -> DataFrame:
    """Thread ``messages`` (``message_id``, ``board``, ``sent_at``, ``author``, ``text``).

    Adds ``conversation_id`` (the root message's id), ``parent_id``, ``depth`` and ``turn``. Turns
    are numbered from 0 by depth and then time, so a reply always follows its parent. Quotations
    and attribution lines are stripped from ``text``. A quote level is linked only if at least
    ``min_overlap_ratio`` of its text comes from a single earlier message.

    A message with no parent starts a conversation. Null boards are treated as one board, null
    timestamps sort first, and ties are broken by id. Null text becomes an empty string. Identical
    rows are deduplicated; distinct rows with the same or a null id remain separate messages. Other
    columns are ignored.
    """
    message_key = "struct(sent_at, message_id, xxhash64(board, author, text) AS content) AS message"
    keyed_df = messages.selectExpr(
        message_key, "board", "author", "nvl(string(text), '') AS text"
    )
    with Workspace(messages.sparkSession) as workspace:
        parents_df = workspace.store(
            _find_parents(
                workspace,
                _extract_passages(parse_quote_levels(keyed_df)),
                min_overlap_ratio,
            )
        )
        nodes_df = (
            keyed_df.select("message").distinct().join(parents_df, "message", "left")
        )
        order_cols = ["depth", "message"]
        sliced_df = workspace.store(
            slice_by_range(_with_roots(nodes_df), ["root"], order_cols)
        )
        turns_df = materialize(
            with_sum_before(sliced_df, ["root"], order_cols, F.lit(1), "turn")
        )
    unquoted_text = (
        r"btrim(regexp_replace(levels[0].text, r'\n(?:[ \t]*+\n)++', '\n\n'), ' \t\n')"
    )
    cleaned_df = parse_quote_levels(keyed_df).selectExpr(
        "message", "board", "author", f"{unquoted_text} AS text"
    )
    return turns_df.join(cleaned_df.dropDuplicates(["message"]), "message").selectExpr(
        "root.message_id AS conversation_id",
        "turn",
        "depth",
        "message.message_id",
        "parent.message_id AS parent_id",
        "board",
        "message.sent_at",
        "author",
        "text",
    )


def parse_quote_levels(messages: DataFrame) -> DataFrame:
    """Replace ``text`` with ``levels``, an array of (``level``, ``text``) ascending from level 0.

    Within each level's text, lines belonging to other levels are replaced with empty lines.
    """
    quote_prefix = f"regexp_extract(line, r'{QUOTE_PREFIX_PATTERN}', 0)"
    parsed_line = f"""IF(contains(line, '>'),
                  struct(regexp_count({quote_prefix}, '>') AS level,
                         substring(line, length({quote_prefix}) + 1) AS body),
                  struct(0 AS level, line AS body))"""
    next_level = "get(lines, i + IF(trim(get(lines, i + 1).body) = '', 2, 1)).level"
    is_attribution = (
        f"{next_level} > line.level AND line.body RLIKE r'{ATTRIBUTION_PATTERN}'"
    )
    is_excluded = f"line.level != level OR {is_attribution}"
    bodies = f"transform(lines, (line, i) -> IF({is_excluded}, '', line.body))"
    levels = "sort_array(array_union(array(0), lines.level))"
    return messages.selectExpr(
        "* EXCEPT (text)",
        rf"transform(split(text, r'\r\n?|\n'), line -> {parsed_line}) AS lines",
    ).selectExpr(
        "* EXCEPT (lines)",
        rf"transform({levels}, level -> struct(level, array_join({bodies}, '\n') AS text)) AS levels",
    )


def _extract_passages(parsed_df: DataFrame) -> DataFrame:
    """Return one row per sentence: ``message``, ``level``, ``passage`` hash and ``chars``."""
    # Use inline_outer: with inline, Spark infers a filter that reparses the text for every line.
    sentences_df = (
        parsed_df.selectExpr("message", "board", "inline_outer(levels)")
        .selectExpr(
            "* EXCEPT (text)",
            f"explode(split(text, r'{SENTENCE_BREAK_PATTERN}')) AS sentence",
        )
        .filter(r"sentence RLIKE r'[\p{L}\p{N}]'")
        .selectExpr(
            "*", f"lower(regexp_replace(sentence, r'{NON_WORD_PATTERN}', '')) AS plain"
        )
    )
    passage_exprs = "xxhash64(plain, board) AS passage", "length(plain) AS chars"
    return sentences_df.selectExpr("message", "level", *passage_exprs)


def _find_parents(
    workspace: Workspace, passages_df: DataFrame, min_overlap_ratio: float
) -> DataFrame:
    """Find the ``parent`` of each ``message`` that has one. Parents are earlier, so no cycles."""
    originals_df = workspace.store(
        passages_df.groupBy("passage")
        .agg(
            F.expr("min(message) FILTER (WHERE level = 0) AS original"),
            F.expr("count_if(level > 0) AS n_rows"),
        )
        .filter("n_rows > 0 AND original IS NOT NULL")
    )
    linked_levels_df = (
        skew_lookup_join(
            passages_df.filter("level > 0"), originals_df, ["passage"], "left"
        )
        .groupBy(
            "message",
            "level",
            F.expr("IF(original < message, original, NULL) AS original"),
        )
        .agg(F.expr("sum(chars) AS chars"))
        .groupBy("message", "level")
        .agg(
            F.expr(
                "max(struct(chars, original)) FILTER (WHERE original IS NOT NULL) AS best"
            ),
            F.expr("sum(chars) AS chars"),
        )
        .filter(f"best.chars >= {min_overlap_ratio} * chars")
    )
    prev_original = "lag(best.original) OVER (PARTITION BY message ORDER BY level)"
    return (
        linked_levels_df.selectExpr(
            "message", "best.original AS parent", f"{prev_original} AS quoted"
        )
        .selectExpr(
            "nvl(quoted, message) AS message", "parent", "quoted IS NULL AS first_hand"
        )
        .filter("parent < message")
        .groupBy("message")
        .agg(F.expr("max(struct(first_hand, parent)).parent AS parent"))
    )


def _with_roots(nodes_df: DataFrame) -> DataFrame:
    """Add each message's thread ``root`` and ``depth`` using pointer doubling."""
    workspace = IterationWorkspace(nodes_df.sparkSession)
    initial_exprs = (
        "nvl(parent, message) AS root",
        "bigint(parent IS NOT NULL) AS depth",
    )
    state_df = workspace.store(
        nodes_df.selectExpr("*", *initial_exprs, "parent IS NULL AS arrived")
    )
    while not (unresolved_df := state_df.filter("NOT arrived")).isEmpty():
        ancestors_df = state_df.selectExpr(
            "message AS root", "struct(root, depth, arrived) AS above"
        )
        ancestors_df = ancestors_df.join(
            unresolved_df.groupBy("root").agg(row_count()), "root"
        )
        updated_df = skew_lookup_join(unresolved_df, ancestors_df, ["root"]).selectExpr(
            "message",
            "parent",
            "above.root",
            "depth + above.depth AS depth",
            "above.arrived",
        )
        state_df = workspace.store(state_df.filter("arrived").unionByName(updated_df))
    return state_df.drop("arrived")
