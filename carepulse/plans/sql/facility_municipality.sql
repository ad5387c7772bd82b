-- needs: _silver
SELECT DISTINCT facility_id, municipality_id
FROM _silver
WHERE facility_id IS NOT NULL AND municipality_id IS NOT NULL
