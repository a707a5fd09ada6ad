"""DuckDB SQL reference implementations of ``queries``. They compare all pairs, so they only suit small tables."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_LINKS_SQL = rf"""
    WITH RECURSIVE
    split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i : i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))])
                   AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL),
    links AS (
        SELECT shared.doc_id, other FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 75 * (a.size + b.size - common)),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, size AS n_shingles,
           (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
           (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
    FROM sizes"""

NEAR_DUPLICATE_CLASSES_SQL = (
    f"SELECT * EXCLUDE n_links FROM ({NEAR_DUPLICATE_LINKS_SQL})"
)

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
    WITH
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark WHERE size > 0),
    windows AS (
        SELECT item_id, size,
               unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS passage
        FROM items),
    split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    stretches AS (
        SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start,
               unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS passage
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM split)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
        FROM stretches JOIN windows USING (size, passage))
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""

TRAINING_TRIPLES_SQL = """
    WITH
    vectors AS (
        SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS vector
        FROM embeddings WHERE label IS NOT NULL AND len(vector) = len(embedding)),
    scores AS (
        SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_alike,
               coalesce(list_sum([a.vector[i] * b.vector[i] FOR i IN range(1, len(a.vector) + 1)]), 0)::BIGINT AS score
        FROM vectors a JOIN vectors b ON a.vec_id != b.vec_id WHERE a.vec_id % 50 = 0),
    positives AS (
        SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE is_alike
        QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
    SELECT anchor_id, positive_id,
           (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
           vec_id AS negative_id, positive_score, score AS negative_score
    FROM positives JOIN scores USING (anchor_id)
    WHERE NOT is_alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
    QUALIFY rank <= 3"""

_LEAF_SQL = " || ".join(
    f"coalesce(strlen({name}::VARCHAR) || ':' || {name}, '-')"
    for name in ("doc_id", "source", "lang", "n_chars", "text")
)


def _tree_levels_sql(cte_name: str, leaf_table: str) -> str:
    """Build a recursive CTE of all Merkle tree nodes over ``leaf_table``. Each node covers ``span`` leaf positions."""
    return f"""{cte_name} AS (
        SELECT tree, place, digest, 1::BIGINT AS span, count(*) OVER (PARTITION BY tree) AS width FROM {leaf_table}
        UNION ALL
        SELECT tree, place // 3, sha256(string_agg(digest, '' ORDER BY place)), span * 3, (width + 2) // 3
        FROM {cte_name} WHERE width > 1 GROUP BY tree, place // 3, span, width)"""


def _proof_steps_sql(
    part: int, node_table: str, tree_expr: str, position_expr: str
) -> str:
    """Build a query for the left and right siblings on the path from ``position_expr`` up, per leaf and level."""
    return f"""
        SELECT doc_id, {part} AS part, span,
               coalesce(string_agg(n.digest, '' ORDER BY n.place) FILTER (n.place < {position_expr} // span), '') AS before,
               coalesce(string_agg(n.digest, '' ORDER BY n.place) FILTER (n.place > {position_expr} // span), '') AS after
        FROM leaves JOIN {node_table} n ON n.tree = {tree_expr} AND n.place // 3 = {position_expr} // span // 3 AND width > 1
        GROUP BY doc_id, span"""


# Audits the table ``copy`` against the manifest of ``documents``.
MANIFEST_AUDIT_SQL = f"""
    WITH RECURSIVE
    leaves AS (
        SELECT doc_id, sha256({_LEAF_SQL}) AS digest, dense_rank() OVER (ORDER BY source NULLS FIRST) - 1 AS tree,
               row_number() OVER (PARTITION BY source ORDER BY doc_id) - 1 AS place
        FROM documents),
    {_tree_levels_sql("lower_nodes", "leaves")},
    subroots AS (SELECT 0 AS tree, tree AS place, digest FROM lower_nodes WHERE width = 1),
    {_tree_levels_sql("upper_nodes", "subroots")},
    steps AS ({_proof_steps_sql(0, "lower_nodes", "leaves.tree", "leaves.place")}
        UNION ALL {_proof_steps_sql(1, "upper_nodes", "0", "leaves.tree")}),
    proofs AS (SELECT doc_id, list(before || '*' || after ORDER BY part, span) AS proof FROM steps GROUP BY doc_id)
    SELECT doc_id, leaves.digest AS leaf, subroots.digest AS subroot,
           (SELECT digest FROM upper_nodes WHERE width = 1) AS root,
           sha256(replace(coalesce(array_to_string(proof, ''), ''), '*', '')) AS proof_sha256,
           list_reduce(list_prepend(found, proof), lambda node, step: sha256(replace(step, '*', node))) AS folded_root,
           folded_root IS NOT DISTINCT FROM (SELECT digest FROM upper_nodes WHERE width = 1) AS verified
    FROM leaves JOIN subroots ON subroots.place = leaves.tree LEFT JOIN proofs USING (doc_id)
    LEFT JOIN (SELECT doc_id, sha256({_LEAF_SQL}) AS found FROM copy) USING (doc_id)"""
