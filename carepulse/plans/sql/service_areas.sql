-- needs: _silver, facility_capacity, facility_municipality
WITH flow AS (
  SELECT residence_municipality_id AS home, municipality_id AS treating, count(*) AS n
  FROM _silver
  WHERE residence_municipality_id IS NOT NULL AND municipality_id IS NOT NULL
  GROUP BY ALL
), best AS (
  SELECT home, treating FROM flow QUALIFY row_number() OVER (PARTITION BY home ORDER BY n DESC, treating) = 1
), reached AS (
  SELECT * FROM (
    WITH RECURSIVE reach(a, b) AS (
      SELECT m, m FROM (SELECT home AS m FROM flow UNION SELECT treating FROM flow)
      UNION
      SELECT a, s.y FROM reach JOIN (SELECT home AS x, treating AS y FROM best UNION SELECT treating, home FROM best) s ON b = s.x
    )
    SELECT a, b FROM reach
  )
), treated AS (
  SELECT treating AS b, sum(n) AS n FROM flow GROUP BY treating
), areas AS (
  SELECT a AS municipality_id, b AS area_id
  FROM reached LEFT JOIN treated USING (b)
  QUALIFY row_number() OVER (PARTITION BY a ORDER BY coalesce(n, 0) DESC, b) = 1
), demand AS (
  SELECT h.area_id, sum(n) AS admissions, sum(CASE WHEN h.area_id = t.area_id THEN n ELSE 0 END) AS inside
  FROM flow JOIN areas h ON home = h.municipality_id JOIN areas t ON treating = t.municipality_id
  GROUP BY h.area_id
), capacity AS (
  SELECT area_id, sum(beds) AS beds
  FROM (SELECT DISTINCT area_id, facility_id FROM areas JOIN facility_municipality USING (municipality_id)) JOIN facility_capacity USING (facility_id)
  GROUP BY area_id
), sizes AS (
  SELECT area_id, count(*) AS municipalities FROM areas GROUP BY area_id
)
SELECT area_id, municipalities, CAST(coalesce(admissions, 0) AS BIGINT) AS admissions,
  ((2000 * inside + admissions) // (2 * admissions)) / 1000 AS inside_share, CAST(beds AS BIGINT) AS beds,
  CASE WHEN beds > 0 THEN ((200 * coalesce(admissions, 0) + beds) // (2 * beds)) / 100 END AS pressure
FROM sizes LEFT JOIN demand USING (area_id) LEFT JOIN capacity USING (area_id)
