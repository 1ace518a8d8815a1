"""Brute-force DuckDB SQL reference implementations of the corpus queries, for small tables."""


def _build_components_sql(table: str, key: str, class_column: str) -> str:
    """Build SQL for each row's out-degree and lowest reachable ID in directed ``links(a, b)``."""
    return f"""
    reach(a, b) AS (
        SELECT {key}, {key} FROM {table}
        UNION
        SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
    )
    SELECT a AS {key}, (SELECT count(*) FROM links WHERE links.a = reach.a) AS n_links,
           min(b) AS {class_column}, min(b) = a AS kept
    FROM reach GROUP BY a
    """


COSINE_COMPONENTS_SQL = f"""
    WITH RECURSIVE usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    ),
    links AS MATERIALIZED (
        SELECT l.vec_id AS a, r.vec_id AS b FROM usable l JOIN usable r
        ON l.label = r.label AND len(l.v) = len(r.v) AND l.vec_id <> r.vec_id
        WHERE list_cosine_similarity(l.v, r.v) >= 0.98
    ),
    {_build_components_sql("embeddings", "vec_id", "component_id")}
"""

JACCARD_CLASSES_SQL = rf"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(lower(text), '[^\s\pZ]+') AS w FROM documents
    ),
    grams AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(w) - 3, 2)), lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2],
            w[i + 3], w[i + 4]))) AS gram
        FROM words WHERE len(w) > 0
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams),
    links AS MATERIALIZED (
        SELECT l.doc_id AS a, r.doc_id AS b FROM sized l JOIN sized r USING (gram)
        WHERE l.doc_id <> r.doc_id
        GROUP BY a, b, l.size, r.size HAVING 5 * count(*) >= 4 * (l.size + r.size - count(*))
    ),
    {_build_components_sql("documents", "doc_id", "class_id")}
"""

DEDUPLICATED_BYTES_SQL = """
    WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
    places AS (
        SELECT doc_id, place, content[place:place] AS byte, content[place:place + 99] AS passage
        FROM (SELECT *, unnest(range(1, octet_length(content) + 1)) AS place FROM texts)
    ),
    repeats AS (
        SELECT doc_id, place, byte, octet_length(passage) = 100
               AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
        FROM places
    ),
    covered AS (
        SELECT *, bool_or(repeated)
                  OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed
        FROM repeats
    ),
    spans AS (
        SELECT *, removed AND NOT lag(removed, 1, false)
                  OVER (PARTITION BY doc_id ORDER BY place) AS opens
        FROM covered
    )
    SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
           count(*) FILTER (opens) AS n_spans,
           sha256(unhex(
               coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), '')
           )) AS kept_sha256
    FROM texts LEFT JOIN spans USING (doc_id) GROUP BY doc_id
"""


def build_prefix_nodes_sql(turns_sql: str, conversations_sql: str) -> str:
    """Build SQL for the trie of a turns query and a conversation ID query, listing every prefix."""
    return f"""
    WITH spelled AS (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM ({turns_sql})
    ),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text)
                  AS depth
        FROM spelled
    ),
    prefixes AS (
        SELECT conv_id, depth, length(text) AS tokens,
               string_agg(md5(to_json([role, text])), '')
               OVER (PARTITION BY conv_id ORDER BY depth) AS prefix
        FROM numbered
        UNION ALL SELECT DISTINCT conv_id, 0, 0, '' FROM ({conversations_sql})
    ),
    nodes AS MATERIALIZED (
        SELECT prefix, depth, tokens, min(conv_id) AS conv_id, count(*) AS n_convs,
               string_agg(conv_id::TEXT, ',' ORDER BY conv_id) FILTER (depth = n_turns) AS ends
        FROM (SELECT *, max(depth) OVER (PARTITION BY conv_id) AS n_turns FROM prefixes)
        GROUP BY ALL
    ),
    linked AS MATERIALIZED (
        SELECT node.*, parent.conv_id AS parent_conv_id, parent.prefix AS parent
        FROM nodes node LEFT JOIN nodes parent
        ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[:32 * (node.depth - 1)]
    ),
    counted AS MATERIALIZED (
        SELECT *, (SELECT count(*) FROM linked child WHERE child.parent = node.prefix) AS n_children
        FROM linked node
    )
    SELECT top.conv_id, top.depth, top.parent_conv_id, top.n_convs, top.n_children,
           count(*) FILTER (below.n_children = 0) AS n_leaves,
           sum((below.n_convs - 1) * below.tokens)::BIGINT AS saved_tokens,
           sha256(coalesce(top.ends, '')) AS ends_sha256
    FROM counted top JOIN counted below ON starts_with(below.prefix, top.prefix)
    GROUP BY ALL
    """


PREFIX_NODES_SQL = build_prefix_nodes_sql("FROM conversations", "FROM conversations")
