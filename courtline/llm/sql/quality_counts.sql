WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT serial, unnest(range(1, len(words) - 1)) AS place,
           unnest([array_to_string(words[start:start + 2], ' ') FOR start IN range(1, len(words) - 1)]) AS three
    FROM split
), repeated AS (
    SELECT serial, place FROM windows QUALIFY count(*) OVER (PARTITION BY serial, three) > 1
), covered AS (
    SELECT serial, count(DISTINCT place + step) AS n FROM repeated, range(3) steps (step) GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (serial)
