-- Classification of every listed entry.
WITH has AS (SELECT DISTINCT file_id FROM file_lines)
SELECT c.file_id, c.corpus, c.file_name,
       CASE WHEN c.entry_kind = 'dir' THEN 'directory'
            WHEN c.entry_kind <> 'file' THEN 'other'
            WHEN starts_with(c.file_name, '.') OR starts_with(c.file_name, '_') THEN 'hidden'
            WHEN regexp_matches(c.file_name, '[@\t\n\r]') THEN 'unsafe_name'
            WHEN h.file_id IS NULL THEN 'empty'
            ELSE 'document' END AS status
FROM corpus_files c LEFT JOIN has h USING (file_id)
