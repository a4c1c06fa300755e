-- uses: normalised_lines
WITH split AS (
    SELECT doc_id, ifnull(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           count(*) OVER (PARTITION BY source) AS host_documents
    FROM documents
), repeated_windows AS (
    SELECT doc_id, place
    FROM (SELECT doc_id, unnest([{'place': n, 'run': words[n:n + 2]} FOR n IN range(1, len(words) - 1)],
                                max_depth := 2)
          FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated_windows)
    GROUP BY doc_id
), held_lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) AS holders
    FROM normalised_lines
    WHERE line_words > 0
), template_lines AS (
    SELECT doc_id, line, line_words, len(words) AS doc_words,
           holders > 3 AND holders > 0.005 * host_documents AS over_share,
           over_share OR holders > 10 AS is_template
    FROM held_lines JOIN split USING (doc_id)
), judged_lines AS (
    SELECT *, over_share OR (is_template AND sum(if(is_template, 0, line_words)) OVER (PARTITION BY doc_id)
                                             >= greatest(20, 0.3 * doc_words)) AS goes
    FROM template_lines
), line_figures AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines,
           count(*) FILTER (goes) AS lost_lines, sum(line_words) FILTER (goes) AS lost_words
    FROM judged_lines
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, ifnull(dup_lines, 0) AS n_dup_lines,
           ifnull(repeat_words, 0) AS n_repeat_words, ifnull(lost_lines, 0) AS n_removed_lines,
           ifnull(lost_words, 0)::BIGINT AS n_removed_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           n_removed_words > 0 AND n_words - n_removed_words < greatest(20, 0.3 * n_words) AS depleted
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN line_figures USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT depleted AS kept, depleted, n_removed_lines, n_removed_words
FROM measured
