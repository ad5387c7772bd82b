-- needs: _raw_chapters
SELECT DIAG_PRINC AS diagnosis, min(chapter) AS chapter, count(*) AS rows
FROM _raw_chapters
GROUP BY DIAG_PRINC
