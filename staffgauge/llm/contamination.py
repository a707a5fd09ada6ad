"""Detect benchmark contamination in a corpus using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles at known offsets. A document span that meets the match threshold
must contain at least one of the window's rarest shingles (its prefix), so only those are joined. The shingle's offset
aligns the window with the document, out-of-bounds spans are dropped, and the remaining candidates are verified
word by word. Only built-in Spark functions are used.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    least,
    lit,
    md5,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    unhex,
    xxhash64,
)

from staffgauge.llm.frames import nest_row, checkpoint_phase, doc_id_key, unnest_row
from staffgauge.operators.columns import with_parsed

# Words are delimited by non-alphanumeric ASCII characters. Listing them individually lets Java's
# regex engine use a bit set, whereas ranges would be tested sequentially.
WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# The text hash (``version``) distinguishes rows with the same ID.
DOCUMENT_KEY = ["doc", "version"]


class MatchConfig(NamedTuple):
    """Settings for matching benchmark windows against documents.

    A window matches when at least ``percent`` of its shingles appear at the expected offsets; 100 requires every
    word to match. An item shorter than ``window_words`` forms a single window. The benchmark's shingle hashes are
    broadcast if there are at most ``broadcast_shingles`` of them, and shuffled otherwise.
    """

    window_words: int = 10
    shingle_words: int = 4
    percent: int = 100
    broadcast_shingles: int = 4_000_000


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``items`` by matching against ``benchmark`` (``item_id``, ``text``).

    ``hit_words`` holds the zero-based positions of words covered by a matching window, and ``items`` holds the
    matching item IDs; both are sorted. Matching ignores ASCII case and ASCII punctuation.

    Null and empty texts in either table have no words. Each document row is matched on its own text, regardless of
    its ID. Item IDs are deduplicated. An item with a null ID contributes to ``hit_words`` but not to ``items``.
    Text is never truncated, and an empty benchmark produces no hits.
    Other columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    hits = _find_hits(docs, benchmark, config)
    marked = _with_document_key(
        docs, n_words=regexp_count("text", lit(WORD_PATTERN))
    ).join(hits, DOCUMENT_KEY, "left")
    array_cols = {
        name: coalesce(name, array().cast(hits.schema[name].dataType))
        for name in ("hit_words", "items")
    }
    return unnest_row(
        marked, n_words=coalesce("n_words", lit(0)).cast("long"), **array_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which ``mark_contamination`` finds a hit, leaving the rest unchanged."""
    return unnest_row(
        _with_document_key(docs).join(
            _find_hits(docs, benchmark, config), DOCUMENT_KEY, "left_anti"
        )
    )


def _with_document_key(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    return nest_row(docs, doc=doc_id_key(), version=xxhash64("text"), **extra_cols)


def _with_words(df: DataFrame, text_col: str) -> DataFrame:
    lowercased = translate(text_col, ascii_uppercase, ascii_lowercase)
    return with_parsed(df, words=regexp_extract_all(lowercased, lit(WORD_PATTERN), 0))


def _explode_shingles(df: DataFrame, max_width: int) -> DataFrame:
    """Explode ``words`` into one row per shingle of ``width`` words, with its ``position`` and hash (``shingle``)."""
    hash_args_sql = ", ".join(
        f"if({offset} < width, words[position + {offset}], NULL)"
        for offset in range(max_width)
    )
    start_position = expr("explode(sequence(0, size(words) - width))")
    positions = df.filter("size(words) >= width").withColumn("position", start_position)
    return positions.withColumns(
        {"shingle": expr(f"xxhash64({hash_args_sql})"), "n_words": size("words")}
    )


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return distinct windows with their ``words``, ``items``, shingle ``width`` and match threshold (``needed``)."""
    window_size = config.window_words
    windows_sql = f"transform(sequence(1, greatest(size(words) - {window_size} + 1, 1)), first -> slice(words, first, {window_size}))"
    items = _with_words(benchmark.select("item_id", "text"), "text").filter(
        "size(words) > 0"
    )
    return (
        items.selectExpr("item_id", f"explode({windows_sql}) AS words")
        .groupBy("words")
        .agg(sort_array(collect_set("item_id")).alias("items"))
        .withColumn("window", unhex(md5(array_join("words", " "))))
        .withColumn("width", least(size("words"), lit(config.shingle_words)))
        .withColumn(
            "needed",
            expr(f"int(((size(words) - width + 1) * {config.percent} + 99) DIV 100)"),
        )
    )


def _find_hits(docs: DataFrame, benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return ``hit_words`` and ``items`` for each document with at least one match."""
    if (
        min(config.window_words, config.shingle_words) < 1
        or not 0 < config.percent <= 100
    ):
        raise ValueError(
            "Windows and shingles need at least one word, and percent must be from 1 to 100"
        )
    windows = checkpoint_phase(
        _build_benchmark_windows(benchmark, config), "benchmark-windows"
    )
    window_shingles = _explode_shingles(windows, config.shingle_words).selectExpr(
        "window",
        "needed",
        "width",
        "shingle",
        "position AS offset",
        "n_words AS length",
    )
    texts = _with_document_key(docs).select(*DOCUMENT_KEY, "row.text")
    occurrences = checkpoint_phase(
        _find_shingle_occurrences(texts, window_shingles, config), "benchmark-shingles"
    )
    candidates = (
        occurrences.join(
            _select_prefix_shingles(window_shingles, occurrences), "shingle"
        )
        .withColumn("start", expr("position - offset"))
        .filter("start >= 0 AND start + length <= n_words")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("window", "start", "length")).alias("candidates"))
    )
    spans = _with_words(texts.join(candidates, DOCUMENT_KEY), "text").selectExpr(
        *DOCUMENT_KEY,
        "inline(transform(candidates, c -> struct(c.window, c.start, slice(words, c.start + 1, c.length) AS stretch)))",
    )
    aligned_shingles_sql = "filter(sequence(1, size(words) - width + 1), i -> slice(words, i, width) = slice(stretch, i, width))"
    verified = spans.join(windows, "window").filter(
        f"size({aligned_shingles_sql}) >= needed"
    )
    hits = verified.withColumn(
        "hit_words", expr("sequence(start, start + size(words) - 1)")
    )
    aggregations = (
        sort_array(array_distinct(flatten(collect_set(name)))).alias(name)
        for name in ("hit_words", "items")
    )
    return checkpoint_phase(
        hits.groupBy(*DOCUMENT_KEY).agg(*aggregations), "benchmark-hits"
    )


def _find_shingle_occurrences(
    texts: DataFrame, window_shingles: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return every occurrence of a benchmark shingle in the corpus."""
    benchmark_shingles = window_shingles.select("width", "shingle").distinct()
    counts_by_width = dict(benchmark_shingles.groupBy("width").count().collect())
    can_broadcast = sum(counts_by_width.values()) <= config.broadcast_shingles
    benchmark_shingles = benchmark_shingles.select("shingle").hint(
        "broadcast" if can_broadcast else "merge"
    )
    tokenized = _with_words(texts, "text").withColumn(
        "width", explode(lit(sorted(counts_by_width)).cast("array<int>"))
    )
    corpus_shingles = _explode_shingles(tokenized, config.shingle_words).select(
        *DOCUMENT_KEY, "n_words", "position", "shingle"
    )
    return corpus_shingles.join(benchmark_shingles, "shingle", "left_semi")


def _select_prefix_shingles(
    window_shingles: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Select enough of each window's rarest shingles, by corpus frequency, that any match must contain one."""
    frequencies = window_shingles.join(
        occurrences.groupBy("shingle").count(), "shingle", "left"
    )
    by_frequency = sort_array(collect_list(struct("count", "shingle", "offset")))
    ordered = frequencies.groupBy("window", "length", "needed").agg(
        by_frequency.alias("ordered")
    )
    prefixes = ordered.selectExpr(
        "window", "length", "inline(slice(ordered, 1, size(ordered) - needed + 1))"
    )
    return prefixes.filter("count > 0")
