-- For every term one edit away from a term in ten times as many documents: the commonest such term.
WITH docs AS (
    SELECT file_id FROM corpus_files
    WHERE entry_kind = 'file' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
), toks AS (
    SELECT DISTINCT file_id, regexp_replace(lower(token), '[.,''{}=(!?)"]', '', 'g') AS term
    FROM (SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\f\r]+')) AS token FROM file_lines JOIN docs USING (file_id))
), vocab AS (
    SELECT term, count(*) AS doc_freq FROM toks
    WHERE term <> '' AND NOT regexp_full_match(term, '(?s)(?:\[.*\]|[0-9](?:.*[\p{L}\p{Nd}_])?|[^a-zA-Z0-9]+[a-zA-Z0-9:]*)') AND length(term) >= 5
    GROUP BY term
), places AS (
    SELECT term, doc_freq, unnest(range(1, length(term) + 1)) AS i FROM vocab
), shorter AS (
    SELECT term, doc_freq, i, substring(term, 1, i - 1) || substring(term, i + 1) AS rest FROM places
), swapped AS (
    SELECT term, doc_freq, substring(term, 1, i - 1) || substring(term, i + 1, 1) || substring(term, i, 1) || substring(term, i + 2) AS other
    FROM places WHERE i < length(term)
), near AS (
    SELECT a.term, b.term AS correction, a.doc_freq, b.doc_freq AS cf FROM shorter a JOIN shorter b ON a.i = b.i AND a.rest = b.rest
    UNION SELECT a.term, b.term, a.doc_freq, b.doc_freq FROM shorter a JOIN vocab b ON a.rest = b.term
    UNION SELECT b.term, a.term, b.doc_freq, a.doc_freq FROM shorter a JOIN vocab b ON a.rest = b.term
    UNION SELECT a.term, b.term, a.doc_freq, b.doc_freq FROM swapped a JOIN vocab b ON a.other = b.term
)
SELECT term, correction, doc_freq, cf AS correction_doc_freq FROM near
WHERE term <> correction AND cf >= 10 * doc_freq
QUALIFY row_number() OVER (PARTITION BY term ORDER BY cf DESC, encode(correction)) = 1
