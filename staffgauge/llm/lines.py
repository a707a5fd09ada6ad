"""Line-level deduplication within edit distance 1, using a deletion-neighbourhood join.

Two lines are one edit apart only if deleting at most one character from each produces the same variant. A line
has one variant per character, so variants are generated per window: the join key is a hash of the variant's
window and its *context*, the text on both sides. Variants whose context occurs in no other line cannot match
and are never generated. This filter runs twice: on half lines, then on windows of about sqrt(length) characters.
Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    xxhash64,
)

from staffgauge.llm.frames import (
    WORD_PATTERN,
    nest_row,
    checkpoint_phase,
    doc_id_key,
    unnest_row,
)
from staffgauge.operators.columns import with_parsed
from staffgauge.operators.joins import join_splittable

# The text hash distinguishes rows that share an ID.
DOCUMENT_KEY = ["doc", "version"]
LINE_KEY = [*DOCUMENT_KEY, "line_no"]


def drop_repeated_lines(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Remove from ``text`` every line within one edit of an earlier line anywhere in the corpus.

    An edit inserts, deletes or replaces a character. Lines are split on line feeds and ordered by ``doc_id``
    and position. An earlier line counts as a match even if it is itself removed. Adds ``n_lines``, plus the
    zero-based numbers of the removed lines as ``exact_repeats`` and ``near_repeats``. Lines shorter than
    ``min_length`` are skipped; raise it for code or lists, whose brackets and numbers are all one edit apart.

    Blank lines are always kept, and a null text stays null with zero lines. Rows with a null ID sort last. Rows with
    the same ID and text are treated as one document and get the same result; other ties are broken by text hash.
    Lines are never truncated.
    Existing columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    keyed_docs = nest_row(docs, doc=doc_id_key(), version=xxhash64("text"))
    lines = _explode_lines(keyed_docs).filter(col("length") >= min_length)
    zero_and_one = lit(0), lit(1)
    context_hashes = [
        _half_context_hash(n_deleted, half)
        for n_deleted in zero_and_one
        for half in zero_and_one
    ]
    distinct_lines = lines.groupBy(
        "digest", "check", array(*context_hashes).alias("contexts")
    ).agg(F.min(struct(*LINE_KEY)).alias("place"), count("*").alias("copies"))
    distinct_lines = checkpoint_phase(distinct_lines, "distinct-lines")
    near_duplicates = checkpoint_phase(
        _find_near_duplicates(
            checkpoint_phase(
                _find_candidate_lines(keyed_docs, distinct_lines), "suspect-lines"
            )
        ),
        "near-lines",
    )
    repeated_lines = distinct_lines.filter("copies > 1").select(
        "digest", "check", "place"
    )
    exact_duplicates = lines.join(repeated_lines, ["digest", "check"]).filter(
        struct(*LINE_KEY) != col("place")
    )
    removals = (
        exact_duplicates.selectExpr(*DOCUMENT_KEY, "line_no AS exact")
        .unionByName(
            near_duplicates.selectExpr(*DOCUMENT_KEY, "line_no AS near"),
            allowMissingColumns=True,
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(*(sort_array(collect_set(kind)).alias(kind) for kind in ("exact", "near")))
    )
    return _rebuild_text(keyed_docs.join(removals, DOCUMENT_KEY, "left"))


def _explode_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line. ``digest`` and ``check`` together form a 128-bit hash."""
    lines = keyed_docs.select(
        *DOCUMENT_KEY, posexplode(split("row.text", "\n")).alias("line_no", "line")
    )
    derived_columns = {
        "digest": xxhash64("line"),
        "check": xxhash64(lit(1), "line"),
        "length": length("line"),
    }
    return lines.filter(col("line").rlike(WORD_PATTERN.removesuffix("+"))).withColumns(
        derived_columns
    )


def _half_context_hash(n_deleted: Column, half: Column) -> Column:
    """Hash the length and unchanged half of the variants that delete ``n_deleted`` characters from ``half``."""
    width = shiftright(col("length") - n_deleted, 1) + 1
    prefix = substr("line", lit(1), half * width)
    suffix = substr("line", (half + 1) * width + n_deleted + 1)
    return xxhash64(col("length") - n_deleted, half, prefix, suffix)


def _filter_shared_contexts(windows: DataFrame) -> DataFrame:
    """Keep the windows whose ``context`` also occurs in another line."""
    shared_contexts = (
        windows.groupBy("context").count().filter("count > 1").select("context")
    )
    return join_splittable(windows, shared_contexts, "context", "left_semi")


def _find_candidate_lines(
    keyed_docs: DataFrame, distinct_lines: DataFrame
) -> DataFrame:
    """Return the key (``place``) and text (``line``) of each distinct line that shares a half with another."""
    line_keys = _filter_shared_contexts(
        distinct_lines.select("place.*", explode("contexts").alias("context"))
    )
    line_numbers = line_keys.groupBy(*DOCUMENT_KEY).agg(
        collect_set("line_no").alias("wanted")
    )
    candidate_docs = keyed_docs.join(line_numbers, DOCUMENT_KEY).withColumn(
        "lines", explode(array(split("row.text", "\n")))
    )
    lines = candidate_docs.selectExpr(
        *DOCUMENT_KEY,
        "inline(transform(wanted, n -> struct(n AS line_no, lines[n] AS line)))",
    )
    return lines.select(struct(*LINE_KEY).alias("place"), "line").distinct()


def _generate_deletion_variants(candidate_lines: DataFrame) -> DataFrame:
    """Generate the ``variant`` join keys for each line.

    ``cut`` is the one-based position of the deleted character in the window, or 0 if none is deleted.
    ``head`` and ``tail`` count the characters before and after the window.
    """
    # Build each context hash from the other windows' hashes, so hashing all of a line's contexts takes linear time.
    window_expr = """struct(
        at * width AS head,
        greatest(length - deleted - (at + 1) * width, 0) AS tail,
        xxhash64(length - deleted, at, slice(before, 1, at), slice(after, at + 2, size(after))) AS context,
        concat_ws('', get(blocks, at), left(get(blocks, at + 1), deleted)) AS piece)"""
    block_pattern = expr("'(?s).{1,' || width || '}+'")
    sized_lines = (
        candidate_lines.withColumn("length", length("line"))
        .withColumn("deleted", explode(lit([0, 1])))
        .withColumn("width", expr("int(sqrt(length - deleted)) + 1"))
    )
    windows = with_parsed(
        sized_lines,
        blocks=regexp_extract_all("line", block_pattern, 0),
        shifted=regexp_extract_all(expr("substr(line, deleted + 1)"), block_pattern, 0),
        before=expr("transform(blocks, block -> xxhash64(block))"),
        after=expr("transform(shifted, block -> xxhash64(block))"),
        windows=expr(
            f"transform(sequence(0, int((length - deleted) DIV width)), at -> {window_expr})"
        ),
    ).select("place", "deleted", inline("windows"))
    deletions = _filter_shared_contexts(
        checkpoint_phase(windows, "line-windows")
    ).withColumn("cut", expr("explode(sequence(deleted, deleted * length(piece)))"))
    variant_expr = (
        "xxhash64(context, if(cut = 0, piece, overlay(piece, '', cut, 1))) AS variant"
    )
    return deletions.selectExpr("place", "head", "tail", "cut", variant_expr)


def _find_near_duplicates(candidate_lines: DataFrame) -> DataFrame:
    """Return the keys of lines that are one edit away from an earlier line.

    Lines that produce a variant by deleting the same position are all one edit apart, so comparing against the
    earliest is sufficient.
    """
    variants = _generate_deletion_variants(candidate_lines)
    earliest = variants.groupBy("variant", col("cut").alias("earlier_cut")).agg(
        F.min("place").alias("earlier")
    )
    candidate_pairs = (
        variants.join(earliest.hint("merge"), "variant")
        .filter("earlier < place AND (cut = earlier_cut OR cut = 0 OR earlier_cut = 0)")
        .dropDuplicates(["place", "earlier"])
    )
    line_pairs = candidate_pairs.join(candidate_lines, "place").join(
        candidate_lines.toDF("earlier", "earlier_line"), "earlier"
    )
    # Spark's levenshtein takes quadratic time even with a threshold, so run it on the windows only.
    windows = (
        expr(f"substr({column}, head + 1, length({column}) - head - tail)")
        for column in ("line", "earlier_line")
    )
    same_context = "left(line, head) = left(earlier_line, head) AND right(line, tail) = right(earlier_line, tail)"
    return (
        line_pairs.filter(same_context)
        .filter(levenshtein(*windows, 1) >= 0)
        .select("place.*")
    )


def _rebuild_text(flagged_docs: DataFrame) -> DataFrame:
    exact_repeats, near_repeats = (
        coalesce(kind, lit([]).cast("array<int>")) for kind in ("exact", "near")
    )
    split_docs = flagged_docs.withColumn(
        "lines", explode(array(split("row.text", "\n")))
    )
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), concat(exact_repeats, near_repeats)
    )
    return unnest_row(
        split_docs,
        text=array_join(
            transform(retained_indices, lambda line_no: col("lines")[line_no]), "\n"
        ),
        n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
        exact_repeats=exact_repeats,
        near_repeats=near_repeats,
    )
