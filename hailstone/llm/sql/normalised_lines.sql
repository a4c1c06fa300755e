-- Every line of every document, and what is left of it without case, spacing and the value of numbers.
SELECT *, trim(regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), '[0-9]+', '0', 'g'), ' ')
              AS normalised,
       len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words
FROM (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents))
