-- A null wrapped in a list is counted as a source.
-- uses: normalised_lines
WITH judged AS (
    SELECT *, line_words > 0 AND count(DISTINCT [source]) OVER (PARTITION BY normalised) >= 10 AS goes
    FROM normalised_lines
)
SELECT doc_id, count(*) FILTER (goes) AS n_removed_lines,
       ifnull(sum(line_words) FILTER (goes), 0)::BIGINT AS n_removed_words,
       CASE WHEN count(line) > 0
            THEN ifnull(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') END AS clean_text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
