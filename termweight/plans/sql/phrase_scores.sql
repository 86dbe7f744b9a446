-- Plain scores where fixed phrases of two tokens are single terms.
WITH docs AS (
    SELECT corpus, file_id, file_name AS doc_id FROM corpus_files
    WHERE entry_kind = 'file' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
), listed AS (
    SELECT corpus, file_id, doc_id, line_offset, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS t
    FROM (SELECT DISTINCT file_id, line_offset, line FROM file_lines) JOIN docs USING (file_id)
), toks AS (
    SELECT corpus, file_id, doc_id, line_offset, unnest(range(1, len(t) + 1)) AS i, unnest(t) AS a, unnest(t[2:] || [NULL]) AS b
    FROM listed WHERE len(t) > 0
), words AS (
    SELECT corpus, a AS word, CAST(count(*) AS HUGEINT) AS n FROM toks GROUP BY ALL
), phrases AS (
    SELECT p.corpus, p.a, p.b, true AS phrase
    FROM (SELECT corpus, a, b, CAST(count(*) AS HUGEINT) AS n FROM toks WHERE b IS NOT NULL GROUP BY ALL) p
    JOIN words x ON x.corpus = p.corpus AND x.word = p.a JOIN words y ON y.corpus = p.corpus AND y.word = p.b
    JOIN (SELECT corpus, sum(n) AS n FROM words GROUP BY corpus) s ON s.corpus = p.corpus
    WHERE (p.n - 5) * s.n > 10 * x.n * y.n
), marked AS (
    SELECT t.*, coalesce(phrase, false) AS phrase,
           sum(CASE WHEN phrase THEN 0 ELSE 1 END) OVER (PARTITION BY file_id, line_offset ORDER BY i) AS chain
    FROM toks t LEFT JOIN phrases USING (corpus, a, b)
), chained AS (
    SELECT *, phrase AND row_number() OVER (PARTITION BY file_id, line_offset, chain, phrase ORDER BY i) % 2 = 1 AS begins FROM marked
), read AS (
    SELECT *, coalesce(lag(begins) OVER (PARTITION BY file_id, line_offset ORDER BY i), false) AS taken FROM chained
), counts AS (
    SELECT corpus, doc_id, CASE WHEN begins THEN a || ' ' || b ELSE a END AS term, count(*) AS term_count
    FROM read WHERE NOT taken GROUP BY ALL
), sizes AS (
    SELECT corpus, doc_id, CAST(sum(term_count) AS BIGINT) AS doc_size FROM counts GROUP BY ALL
), vocab AS (
    SELECT corpus, term, count(*) AS doc_freq FROM counts GROUP BY ALL
), nd AS (
    SELECT corpus, count(*) AS num_docs FROM corpus_files GROUP BY ALL
)
SELECT c.corpus, c.doc_id, c.term, c.term_count, s.doc_size, v.doc_freq, n.num_docs,
       log10(c.term_count / s.doc_size + 1) * log10((n.num_docs + 1) / (v.doc_freq + 1)) AS score
FROM counts c JOIN sizes s USING (corpus, doc_id) JOIN vocab v USING (corpus, term) JOIN nd n USING (corpus)
