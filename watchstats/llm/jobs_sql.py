"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 2], ' ')
                                    FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS s
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (s) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n + y.n - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))),
judged AS (
    SELECT *, bare IN (SELECT bare FROM lines WHERE bare != ''
                       GROUP BY bare HAVING count(DISTINCT [source]) >= 8) AS boilerplate
    FROM lines)
SELECT doc_id,
       if(count(line) = 0, NULL,
          coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT boilerplate), '')) AS text,
       count(line) AS n_lines, count(*) FILTER (boilerplate) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_sum([p[1] * p[2] FOR p IN list_zip(q.weights, c.weights)])::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5"""
