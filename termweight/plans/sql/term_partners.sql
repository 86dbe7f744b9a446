-- Each term's ten partners that share most documents beyond those expected by chance.
WITH docs AS (
    SELECT corpus, file_id, file_name AS doc_id
    FROM corpus_files
    WHERE entry_kind = 'file' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
), cells AS (
    SELECT DISTINCT corpus, doc_id, term FROM (
        SELECT d.corpus, d.doc_id, unnest(regexp_extract_all(l.line, '[^ \t\n\x0B\f\r]+')) AS term
        FROM docs d JOIN file_lines l USING (file_id))
), sizes AS (
    SELECT corpus, count(DISTINCT doc_id) AS n FROM cells GROUP BY ALL
), vocab AS (
    SELECT corpus, term, count(*) AS f FROM cells GROUP BY ALL
), frequent AS (
    SELECT c.corpus, c.doc_id, c.term FROM cells c JOIN vocab v USING (corpus, term) WHERE v.f >= 2
), shared AS (
    SELECT a.corpus, a.term, b.term AS other_term, count(*) AS shared_docs
    FROM frequent a JOIN frequent b ON a.corpus = b.corpus AND a.doc_id = b.doc_id AND a.term <> b.term
    GROUP BY ALL HAVING count(*) >= 2
), above AS (
    SELECT s.*, n.n, s.shared_docs * n.n - x.f * y.f AS whole
    FROM shared s JOIN sizes n USING (corpus) JOIN vocab x USING (corpus, term)
    JOIN vocab y ON y.corpus = s.corpus AND y.term = s.other_term
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY corpus, term ORDER BY whole DESC, other_term) AS INTEGER) AS rank
    FROM above WHERE whole > 0
)
SELECT corpus, term, rank, other_term, shared_docs, whole / n AS excess FROM ranked WHERE rank <= 10
