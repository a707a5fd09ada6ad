"""Reconstruct threaded conversations from messages that quote each other.

Each line is tagged with its quote level, normalised and hashed. A quoted line is joined to the latest earlier message
in its conversation that contains the same line, falling back to word n-gram matching. These matches determine each
message's parent. The resulting reply trees are sorted depth-first using pointer doubling. Only built-in Spark
functions are used, and no conversation has to fit in a single task.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    left,
    lit,
    lower,
    ltrim,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from staffgauge.llm.frames import MAX_ID, checkpoint_phase
from staffgauge.operators.columns import with_parsed
from staffgauge.operators.joins import lookup_join
from staffgauge.operators.ranking import running_totals
from staffgauge.operators.reduce import union_tables

# Characters allowed in a quote prefix, and whitespace ignored when comparing lines.
QUOTE_MARKS, BLANKS = "> \t", " \t\xa0"
# Matches the verb in an attribution line ("... wrote:") in English, French, German and Spanish.
ATTRIBUTION_PATTERN = r"(?iU)\b(?:wrote|a écrit|schrieb|escribió)\b"
# ChatML template for one turn, formatted with its role and text.
TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_SENTENCE_END = r"\p{Ll}{4}[.!?]\s"
_BEFORE_FENCE = r"\n(?=[ \t]*```)"
_WORD = r"[\p{L}\p{N}\p{M}]+"
# Partial quotes are matched using the largest of these n-gram sizes that fits the line.
_NGRAM_SIZES = (1, 2, 4, 8)
# Number of hash buckets for pre-filtering: only n-grams that share a bucket with a quoted n-gram are shuffled.
_SLOTS = 1024
# The search for originals is partitioned into blocks of 1024 turns.
_BLOCK = "shiftright(id[0], 10)"
_MESSAGE_KEY = ["conversation", "id"]


def link_quotes(messages: DataFrame) -> DataFrame:
    """Return the parent and quote-stripped ``body`` of each message (``conv_id``, ``turn``, ``role``, ``text``).

    The parent is the earlier message quoted at the outermost level. Ties go to the most quoted message, then the
    latest. Matching ignores case, whitespace and line wrapping, and supports partial lines. ``reply_to`` is the
    parent's turn, and ``id`` and ``parent`` are keys that sort by turn.

    Only quotes that match an earlier message are removed, along with their attribution lines. Unmatched quoted lines
    are preserved, as are fenced code, ">=", and ">>> " in a message with no other quotes.

    Identical rows are deduplicated. Null text is treated as empty, a null role becomes "unknown", and null turns sort
    last. Messages with a null ``conv_id`` form one conversation. Ties on turn are broken by hash. Text is never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    parsed = _parse_messages(messages)
    return _with_bodies(_resolve_parents(parsed), parsed).select(
        "conv_id", "turn", "role", "body", "reply_to", "id", "parent"
    )


def build_conversations(
    messages: DataFrame, part_messages: int = 1000, template: str = TURN_TEMPLATE
) -> DataFrame:
    """Return one row per conversation, with its ``messages`` (see ``link_quotes``) and their rendered ``text``.

    Messages are ordered depth-first through the reply tree, with roots and siblings in turn order. A conversation
    with more than ``part_messages`` messages is split into multiple rows, numbered by ``part``. ``position``
    continues across parts, and ``reply_to`` may refer to a turn in an earlier part.
    """
    if part_messages < 1:
        raise ValueError("A part needs at least one message")
    parsed = _parse_messages(messages)
    threaded = _with_bodies(
        _with_parts(_build_branch_paths(_resolve_parents(parsed)), part_messages),
        parsed,
    )
    message_sql = "struct(branches, id, turn, reply_to, role, body)"
    parts = threaded.groupBy("conv_id", "part").agg(
        expr(f"sort_array(collect_list({message_sql})) AS messages")
    )
    add_position_sql = f"(m, at) -> struct(part * {part_messages} + at AS position, m.turn, m.reply_to, m.role, m.body)"
    rendered_turns = transform(
        "messages", lambda turn: format_string(template, turn["role"], turn["body"])
    )
    return parts.withColumns(
        {
            "messages": expr(f"transform(messages, {add_position_sql})"),
            "n_messages": F.size("messages"),
            "text": array_join(rendered_turns, ""),
        }
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into ``lines``, each with its quote ``level``, normalised ``length`` and hash (``passage``).

    An attribution line is treated as a blank line of the quote it introduces.
    """

    def parse_line(raw: Column, section_index: Column) -> Column:
        content = ltrim(raw, lit(QUOTE_MARKS))
        prefix = left(raw, octet_length(raw) - octet_length(content) + 1)
        level = when(
            section_index % 2 == 0, regexp_count(prefix, lit(">(?!=)"))
        ).otherwise(0)
        normalised = lower(reduce(replace, map(lit, BLANKS), content))
        return struct(level.alias("level"), normalised.alias("plain"), raw.alias("raw"))

    def parse_section(section: Column, section_index: Column) -> Column:
        return transform(
            split(section, "\n"), lambda raw: parse_line(raw, section_index)
        )

    def hash_line(line: Column, index: Column) -> Column:
        next_index = when(get("lines", index + 1)["raw"] == "", index + 2).otherwise(
            index + 1
        )
        matches_pattern = (
            line["plain"].endswith(":")
            & line["raw"].rlike(ATTRIBUTION_PATTERN)
            & ~line["raw"].rlike(_SENTENCE_END)
        )
        is_attribution = (
            (get("lines", next_index)["level"] > line["level"])
            & matches_pattern
            & col("has_quotes")
        )
        level = when(col("has_quotes"), line["level"]).otherwise(0)
        hashed_line = _line_struct(
            level, F.length(line["plain"]), xxhash64("conversation", line["plain"])
        )
        return when(
            is_attribution, _line_struct(line["level"] + 1, lit(0), lit(0))
        ).otherwise(hashed_line)

    df = messages.selectExpr(
        "conv_id",
        "to_json(array(conv_id)) AS conversation",
        "bigint(turn)",
        "coalesce(role, 'unknown') AS role",
        r"'\n' || replace(coalesce(text, ''), '\r\n', '\n') AS text",
    )
    df = df.withColumn(
        "id", array(coalesce("turn", lit(MAX_ID)), xxhash64(*df.columns))
    )
    df = with_parsed(
        df,
        lines=flatten(transform(split("text", _BEFORE_FENCE), parse_section)),
        has_quotes=expr(
            "exists(lines, line -> line.level > 0 AND NOT startswith(line.raw, '>>> '))"
        ),
    )
    return checkpoint_phase(
        df.withColumn("lines", transform("lines", hash_line)).drop("has_quotes"),
        "messages",
    )


def _line_struct(level: Column, length: Column, passage_hash: Column) -> Column:
    return struct(
        level.alias("level"),
        length.alias("length"),
        passage_hash.cast("long").alias("passage"),
    )


def _explode_lines(parsed: DataFrame) -> DataFrame:
    lines = parsed.select(*_MESSAGE_KEY, posexplode("lines").alias("line_no", "line"))
    return lines.select(*_MESSAGE_KEY, "line_no", "line.*").filter("length > 0")


def _resolve_parents(parsed: DataFrame) -> DataFrame:
    """Return each distinct message's ``parent`` and the line numbers of its unmatched quotes (``unknown``)."""
    spans_blocks = expr(f"min({_BLOCK}) < max({_BLOCK}) AS is_long")
    long_conversations = checkpoint_phase(
        parsed.groupBy("conversation").agg(spans_blocks).filter("is_long"),
        "long-conversations",
    )

    def extract_unquoted_lines(messages: DataFrame) -> DataFrame:
        return _explode_lines(messages).filter("level = 0")

    line_matches = _match_quotes(
        _explode_lines(parsed).filter("level > 0"),
        extract_unquoted_lines,
        parsed,
        long_conversations,
    )
    ngrams = checkpoint_phase(
        _extract_quoted_ngrams(line_matches.filter("parent IS NULL"), parsed),
        "quoted-runs",
    )
    ngram_matches = _match_quotes(
        ngrams,
        lambda messages: _extract_original_ngrams(messages, ngrams),
        parsed,
        long_conversations,
    )
    unmatched_lines = expr("flatten(collect_list(unknown)) AS unknown")
    matches = union_tables(
        [
            line_matches.filter("parent IS NOT NULL"),
            ngram_matches,
            parsed.select(*_MESSAGE_KEY),
        ]
    ).repartition(*_MESSAGE_KEY)
    candidates = matches.groupBy(*_MESSAGE_KEY, "level", "parent").agg(
        F.sum("length").alias("length"), unmatched_lines
    )
    parent = expr(
        "max(IF(parent IS NULL, NULL, struct(-level, length, parent))).parent AS parent"
    )
    return checkpoint_phase(
        candidates.groupBy(*_MESSAGE_KEY).agg(parent, unmatched_lines), "replies"
    )


def _match_quotes(
    quoted_passages: DataFrame,
    extract_originals: Callable[[DataFrame], DataFrame],
    parsed: DataFrame,
    long_conversations: DataFrame,
) -> DataFrame:
    """Return the quoted ``length`` per message, ``level`` and ``parent``, along with the unmatched line numbers.

    This is an as-of join of quoted passages to the latest earlier original, partitioned by block. For
    ``long_conversations`` only, a passage's last original from earlier blocks is carried forward into each block.
    """

    def union_occurrences(quotes: DataFrame, messages: DataFrame) -> DataFrame:
        originals = extract_originals(messages).select(*_MESSAGE_KEY, "passage")
        return union_tables([quotes, originals]).withColumn("block", expr(_BLOCK))

    def find_previous_original(
        partition_cols: list[str], *order_cols: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max(expr("IF(level IS NULL, id, NULL)")).over(window)

    passage_key = ["conversation", "passage"]
    occurrences = union_occurrences(
        *(
            lookup_join(df, long_conversations, "conversation", how="left_semi")
            for df in (quoted_passages, parsed)
        )
    )
    latest_per_block = occurrences.groupBy(*passage_key, "block").agg(
        expr("max(IF(level IS NULL, id, NULL)) AS id")
    )
    carried_forward = latest_per_block.withColumn(
        "level", expr("int(NULL)")
    ).withColumn("id", find_previous_original(passage_key, "block"))
    parent = find_previous_original([*passage_key, "block"], "id", isnull("level"))
    matches = (
        union_tables([union_occurrences(quoted_passages, parsed), carried_forward])
        .withColumn("parent", parent)
        .filter("level IS NOT NULL")
    )
    match_totals = matches.groupBy(*_MESSAGE_KEY, "level", "parent").agg(
        F.sum("length").alias("length"),
        expr("collect_set(IF(parent IS NULL, line_no, NULL)) AS unknown"),
    )
    return checkpoint_phase(match_totals, "quotes")


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def _extract_quoted_ngrams(unmatched: DataFrame, parsed: DataFrame) -> DataFrame:
    """Split each ``unknown`` line into n-grams of ``width`` words. The last n-gram may overlap the previous one."""
    texts = unmatched.join(parsed.select(*_MESSAGE_KEY, "text"), _MESSAGE_KEY)
    texts = with_parsed(texts, raw=split("text", "\n"))
    lines = transform(
        "unknown",
        lambda n: struct(n.alias("line_no"), _tokenize(col("raw")[n]).alias("words")),
    )
    width = greatest(
        lit(1), *(when(F.size("words") >= size, size) for size in _NGRAM_SIZES)
    )
    ngrams_sql = """transform(sequence(0, greatest(size(words) - 1, 0), width),
        at -> slice(words, greatest(least(at, size(words) - width), 0) + 1, width))"""
    tokenized = texts.select(*_MESSAGE_KEY, "level", inline(lines)).withColumn(
        "width", width
    )
    return (
        tokenized.select(
            *_MESSAGE_KEY,
            "level",
            "line_no",
            "width",
            explode(expr(ngrams_sql)).alias("run"),
        )
        .withColumns(
            {
                "length": F.length(array_join("run", "")),
                "passage": xxhash64("conversation", "run"),
            }
        )
        .drop("run")
    )


def _extract_original_ngrams(
    messages: DataFrame, quoted_ngrams: DataFrame
) -> DataFrame:
    """Return hashes of the unquoted n-grams that could match ``quoted_ngrams`` in the same conversation."""
    ngram_filters = quoted_ngrams.groupBy("conversation").agg(
        collect_set("width").alias("widths"),
        expr(f"collect_set(pmod(passage, {_SLOTS})) AS slots"),
    )
    unquoted_text = expr(
        r"array_join(filter(split(text, '\n'), (raw, n) -> lines[n].level = 0), ' ')"
    )
    ngram_hashes_sql = f"""flatten(transform(widths, width -> filter(
        transform(words, (word, at) -> xxhash64(conversation, slice(words, at + 1, width))),
        passage -> array_contains(slots, pmod(passage, {_SLOTS})))))"""
    originals = with_parsed(
        lookup_join(messages, ngram_filters, "conversation", how="inner"),
        words=_tokenize(unquoted_text),
    )
    originals = with_parsed(originals, runs=array_distinct(expr(ngram_hashes_sql)))
    return originals.select(*_MESSAGE_KEY, explode("runs").alias("passage"))


def _with_bodies(links: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add each message's ``body``. Blank quoted lines are kept if an unmatched line follows within two lines."""

    def build_line_filter(predicate: str) -> str:
        return f"filter(sequence(0, size(lines) - 1), n -> lines[n].{predicate})"

    preceding_lines_sql = "flatten(transform(unknown, n -> array(n - 1, n - 2)))"
    body_lines_sql = f"array_union({build_line_filter('level = 0')} || unknown, array_intersect({build_line_filter('length = 0')}, {preceding_lines_sql}))"
    body = expr(
        rf"btrim(array_join(transform(sort_array({body_lines_sql}), n -> raw[n]), '\n'), '\n')"
    )
    # Extract bodies before the shuffle; this only requires joining the few messages with unmatched lines.
    unmatched = checkpoint_phase(
        links.filter("size(unknown) > 0").select(*_MESSAGE_KEY, "unknown"),
        "unknown-quotes",
    )
    texts = parsed.join(unmatched, _MESSAGE_KEY, "left").withColumn(
        "unknown", expr("coalesce(unknown, array())")
    )
    texts = with_parsed(texts, raw=split("text", "\n"))
    bodies = texts.select(*_MESSAGE_KEY, "conv_id", "turn", "role", body.alias("body"))
    return links.join(bodies.dropDuplicates(_MESSAGE_KEY), _MESSAGE_KEY).withColumn(
        "reply_to", col("parent")[0]
    )


def _build_branch_paths(links: DataFrame) -> DataFrame:
    """Add a ``branches`` path so that sorting by ``branches`` and ``id`` gives depth-first order.

    The path holds the root and each edge to a reply other than its parent's first, so chains of first replies never
    lengthen it. A branch sorts after the chain it forks from, and branches with later parents sort first.
    """
    first_replies = (
        links.filter("parent IS NOT NULL")
        .groupBy("conversation", "parent")
        .agg(F.min("id").alias("id"))
    )
    segment_sql = "CASE WHEN parent IS NULL THEN id WHEN is_first THEN array() ELSE concat(transform(parent, n -> ~n), id) END"
    edges = links.join(
        first_replies.selectExpr(*_MESSAGE_KEY, "true AS is_first"),
        _MESSAGE_KEY,
        "left",
    )
    paths = checkpoint_phase(
        edges.selectExpr(
            *links.columns, "parent AS above", f"{segment_sql} AS branches"
        ),
        "reply-paths",
    )
    resolved = []
    while not (unresolved := paths.filter("above IS NOT NULL")).isEmpty():
        ancestors = union_tables([*resolved, paths])
        ancestors = ancestors.selectExpr(
            "conversation", "id AS above", "above AS higher", "branches AS upper"
        )
        extended_paths = unresolved.join(
            ancestors, ["conversation", "above"]
        ).selectExpr(
            *links.columns, "higher AS above", "concat(upper, branches) AS branches"
        )
        resolved.append(paths.filter("above IS NULL"))
        paths = checkpoint_phase(extended_paths, "reply-paths")
    return union_tables([*resolved, paths]).drop("above")


def _with_parts(paths: DataFrame, part_messages: int) -> DataFrame:
    """Add each message's ``part``. Row numbers are only computed for conversations with multiple parts."""
    sizes = paths.groupBy("conversation").count().filter(f"count > {part_messages}")
    if (sizes := checkpoint_phase(sizes, "divided-conversations")).isEmpty():
        return paths.withColumn("part", expr("0L"))
    end_offsets = running_totals(sizes, ["conversation"], end=col("count"))
    with_offsets = lookup_join(
        paths,
        end_offsets.selectExpr("conversation", "end - count AS start"),
        "conversation",
    )
    numbered = running_totals(
        with_offsets.filter("start IS NOT NULL"),
        ["conversation", "branches", "id"],
        number=lit(1),
    )
    part_sql = f"coalesce((number - 1 - start) DIV {part_messages}, 0) AS part"
    return union_tables([with_offsets.filter("start IS NULL"), numbered]).selectExpr(
        *paths.columns, part_sql
    )
