-- Connected components of documents whose term sets have Jaccard similarity >= 0.8.
WITH RECURSIVE docs AS (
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
), sets AS (
    SELECT DISTINCT corpus, doc_id, term FROM counts
), sz AS (
    SELECT corpus, doc_id, count(*) AS n FROM sets GROUP BY ALL
), inter AS (
    SELECT a.corpus, a.doc_id AS a, b.doc_id AS b, count(*) AS s
    FROM sets a JOIN sets b ON a.corpus = b.corpus AND a.term = b.term AND a.doc_id < b.doc_id GROUP BY ALL
), links AS (
    SELECT i.corpus, i.a, i.b FROM inter i
    JOIN sz x ON x.corpus = i.corpus AND x.doc_id = i.a JOIN sz y ON y.corpus = i.corpus AND y.doc_id = i.b
    WHERE i.s / (x.n + y.n - i.s) >= 0.8
), edges AS (
    SELECT corpus, a, b FROM links UNION SELECT corpus, b, a FROM links
), reach AS (
    SELECT corpus, a AS src, b AS dst FROM edges
    UNION
    SELECT r.corpus, r.src, e.b FROM reach r JOIN edges e ON e.corpus = r.corpus AND e.a = r.dst
), labels AS (
    SELECT corpus, src AS doc_id, least(src, min(dst)) AS label FROM reach GROUP BY corpus, src
)
SELECT corpus, doc_id, label AS group_first, count(*) OVER (PARTITION BY corpus, label) AS group_size FROM labels
