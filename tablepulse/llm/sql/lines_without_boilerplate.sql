WITH lines AS (
    SELECT doc_id, source, position, line, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, position)
),
boilerplate AS (
    SELECT bare, true AS is_cut
    FROM lines
    WHERE bare <> ''
    GROUP BY bare
    HAVING count(DISTINCT source) >= 10
),
cleaned AS (
    SELECT
        doc_id,
        count(is_cut) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (is_cut IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (bare)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_removed, 0) AS n_removed, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
