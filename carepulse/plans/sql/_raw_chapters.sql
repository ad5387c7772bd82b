-- needs: _code_chapters
SELECT r.*, c.chapter
FROM raw_admissions r
JOIN _code_chapters c ON r.DIAG_PRINC IS NOT DISTINCT FROM c.code
