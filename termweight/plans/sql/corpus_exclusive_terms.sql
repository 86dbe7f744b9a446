-- Terms found in exactly one corpus.
WITH docs AS (
    SELECT corpus, file_id, file_name AS doc_id
    FROM corpus_files
    WHERE entry_kind = 'file' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
), lines AS (
    SELECT DISTINCT file_id, line_offset, line FROM file_lines
), doc_lines AS (
    SELECT d.corpus, d.file_id, d.doc_id, l.line_offset, l.line FROM lines l JOIN docs d USING (file_id)
), toks AS (
    SELECT corpus, doc_id, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS term FROM doc_lines
), counts AS (
    SELECT corpus, doc_id, term, count(*) AS term_count FROM toks GROUP BY ALL
), sizes AS (
    SELECT corpus, doc_id, CAST(sum(term_count) AS BIGINT) AS doc_size FROM counts GROUP BY ALL
), vocab AS (
    SELECT corpus, term, count(*) AS doc_freq FROM counts GROUP BY ALL
), nd AS (
    SELECT corpus, count(*) AS num_docs FROM corpus_files GROUP BY ALL
), scores AS (
    SELECT c.corpus, c.doc_id, c.term, c.term_count, s.doc_size, v.doc_freq, n.num_docs,
           log10(c.term_count / s.doc_size + 1) * log10((n.num_docs + 1) / (v.doc_freq + 1)) AS score
    FROM counts c JOIN sizes s USING (corpus, doc_id) JOIN vocab v USING (corpus, term)
    JOIN nd n USING (corpus)
)
SELECT term, corpus, doc_freq, total FROM (
    SELECT corpus, term, count(*) AS doc_freq, CAST(sum(term_count) AS BIGINT) AS total,
           count(*) OVER (PARTITION BY term) AS holders
    FROM counts GROUP BY corpus, term) WHERE holders = 1
