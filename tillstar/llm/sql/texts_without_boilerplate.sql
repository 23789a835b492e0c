WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents WHERE text != ''),
numbered AS (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM numbered),
spread AS (SELECT bare, bare != '' AND count(DISTINCT source) >= 5 AS shared FROM lines GROUP BY bare),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (shared) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT shared), '') AS kept
    FROM lines JOIN spread USING (bare)
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(kept, text) AS text,
    coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
