"""DuckDB SQL reference implementations of selected jobs, run against views named after the tables.

The queries are used to validate job output, so they favour readability over performance.
"""

EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id = max(doc_id) OVER equal_texts AS kept,
       sha256(text) AS text_sha256
FROM folded
WINDOW equal_texts AS (PARTITION BY text)
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable AS a
    JOIN usable AS b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.93
),
reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other_id) AS component_id,
       vec_id = min(other_id) AS kept
FROM reached
GROUP BY vec_id
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \x09-\x0D]+') AS words FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM texts
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS run
    FROM places
),
repeats AS (
    SELECT doc_id, word, place, place + 50 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_repeat
    FROM windows
),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM repeats
),
spans AS (
    SELECT doc_id, {'start': min(place), 'end': max(place) + 1} AS span
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM judged WHERE is_removed)
    GROUP BY doc_id, run
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256,
       coalesce((SELECT list(span ORDER BY span) FROM spans WHERE spans.doc_id = texts.doc_id), []) AS spans
FROM texts
LEFT JOIN judged USING (doc_id)
GROUP BY texts.doc_id
"""

TOP_PHRASES_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^ \t]+') AS words
    FROM documents
),
counts AS (
    SELECT lang, gram, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS gram
        FROM pieces, range(1, 5) AS sizes(size)
    )
    GROUP BY ALL
),
candidates AS (FROM counts WHERE len(gram) > 1 AND f >= 30),
enclosed AS (
    SELECT lang, f, unnest([gram[:-2], gram[2:], gram[:-3], gram[2:-2], gram[3:]]) AS part FROM candidates
),
weakest AS (
    SELECT whole.lang, array_to_string(whole.gram, ' ') AS phrase, whole.f AS a, head.f AS l, rest.f AS r,
           (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(gram))) AS cut FROM candidates) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.gram = whole.gram[:cut]
    JOIN counts AS rest ON rest.lang = whole.lang AND rest.gram = whole.gram[cut + 1:]
    WHERE NOT EXISTS (
        FROM enclosed WHERE enclosed.lang = whole.lang AND part = whole.gram AND 100 * enclosed.f >= 80 * whole.f
    )
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.gram ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
