-- The three lines of each document whose weighted terms are most like the document's.
WITH docs AS (
    SELECT corpus, file_id, file_name AS doc_id
    FROM corpus_files
    WHERE entry_kind = 'file' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
), lines AS (
    SELECT d.corpus, d.doc_id, l.line_offset, l.line
    FROM docs d JOIN (SELECT DISTINCT file_id, line_offset, line FROM file_lines) l USING (file_id)
), in_line AS (
    SELECT corpus, doc_id, line_offset, term, count(*) AS times FROM (
        SELECT corpus, doc_id, line_offset, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS term FROM lines) GROUP BY ALL
), counts AS (
    SELECT corpus, doc_id, term, sum(times) AS n FROM in_line GROUP BY ALL
), sizes AS (
    SELECT corpus, doc_id, sum(n) AS doc_size FROM counts GROUP BY ALL
), entries AS (
    SELECT corpus, count(*) AS num_docs FROM corpus_files GROUP BY ALL
), rarity AS (
    SELECT corpus, term, log10((num_docs + 1) / (count(*) + 1)) AS icf FROM counts JOIN entries USING (corpus) GROUP BY corpus, term, num_docs
), weights AS (
    SELECT corpus, doc_id, term, icf, log10(n / doc_size + 1) * icf AS score
    FROM counts JOIN sizes USING (corpus, doc_id) JOIN rarity USING (corpus, term)
), norms AS (
    SELECT corpus, doc_id, sqrt(sum(score * score)) AS norm FROM weights GROUP BY ALL HAVING sum(score * score) > 0
), compared AS (
    SELECT corpus, doc_id, line_offset, list(term || chr(0) || times ORDER BY term) AS bag,
           sum(times * icf * score) / sqrt(sum(times * icf * times * icf)) AS product
    FROM in_line JOIN weights USING (corpus, doc_id, term) GROUP BY corpus, doc_id, line_offset HAVING sum(times * icf * times * icf) > 0
), placed AS (
    SELECT corpus, doc_id, line_offset, round(product / norm, 9) AS similarity,
           row_number() OVER (PARTITION BY corpus, doc_id, bag ORDER BY line_offset) AS copy
    FROM compared JOIN norms USING (corpus, doc_id)
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY corpus, doc_id ORDER BY similarity DESC, line_offset) AS INTEGER) AS rank
    FROM placed WHERE copy = 1
)
SELECT corpus, doc_id, rank, line_offset, line, similarity FROM ranked JOIN lines USING (corpus, doc_id, line_offset) WHERE rank <= 3
