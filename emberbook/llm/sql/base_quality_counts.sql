-- The counts behind the quality rules, and whether a document breaks the two fixed limits.
WITH split AS (
  SELECT doc_id, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
    [line FOR line IN string_split(coalesce(text, ''), chr(10))
      IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents
), word AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), triple AS (
  SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS words
  FROM word
  WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
  SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
  FROM triple
  WHERE words IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
)
SELECT doc_id, len(words) AS n_words,
  length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines,
  coalesce(covered, 0) AS n_repeat_words,
  n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split
LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS covered FROM repeated GROUP BY doc_id)
  USING (doc_id)
