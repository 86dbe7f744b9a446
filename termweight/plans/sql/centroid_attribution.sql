-- Held-out documents (file_id divisible by 5) attributed to the nearest corpus centroid.
WITH docs AS (
    SELECT corpus, file_id, file_name AS doc_id
    FROM corpus_files
    WHERE entry_kind = 'file' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
), lines AS (
    SELECT DISTINCT file_id, line_offset, line FROM file_lines
), doc_lines AS (
    SELECT d.corpus, d.file_id, d.doc_id, l.line_offset, l.line FROM lines l JOIN docs d USING (file_id)
), toks AS (
    SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS term FROM doc_lines
), counts AS (
    SELECT file_id, term, count(*) AS term_count FROM toks GROUP BY ALL
), sizes AS (
    SELECT file_id, CAST(sum(term_count) AS BIGINT) AS doc_size FROM counts GROUP BY ALL
), vocab AS (
    SELECT term, count(*) AS doc_freq FROM counts GROUP BY ALL
), sc AS (
    SELECT c.file_id, d.corpus, c.term,
           log10(c.term_count / s.doc_size + 1) * log10(((SELECT count(*) FROM corpus_files) + 1) / (v.doc_freq + 1)) AS score
    FROM counts c JOIN sizes s USING (file_id) JOIN vocab v USING (term) JOIN docs d USING (file_id)
), unit AS (
    SELECT file_id, corpus, term, score / sqrt(sum(score * score) OVER (PARTITION BY file_id)) AS w
    FROM sc WHERE score <> 0
), train AS (
    SELECT * FROM unit WHERE file_id % 5 <> 0
), test AS (
    SELECT * FROM unit WHERE file_id % 5 = 0
), ntrain AS (
    SELECT corpus, count(DISTINCT file_id) AS n FROM train GROUP BY corpus
), cent AS (
    SELECT corpus, term, sum(w) / max(n) AS c FROM train JOIN ntrain USING (corpus) GROUP BY corpus, term
), len AS (
    SELECT corpus, sqrt(sum(c * c)) AS l FROM cent GROUP BY corpus
), dots AS (
    SELECT t.file_id, k.corpus, sum(t.w * k.c) AS dot FROM test t JOIN cent k USING (term) GROUP BY ALL
), best AS (
    SELECT file_id, corpus AS predicted, dot FROM (
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY dot DESC, corpus) AS rk
        FROM dots WHERE dot > 0) WHERE rk = 1
)
SELECT t.file_id, t.corpus, coalesce(b.predicted, (SELECT min(corpus) FROM len)) AS predicted,
       coalesce(b.dot / l.l, 0.0) AS similarity
FROM (SELECT DISTINCT file_id, corpus FROM test) t
LEFT JOIN best b USING (file_id) LEFT JOIN len l ON l.corpus = b.predicted
