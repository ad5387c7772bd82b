-- needs: facility_pressure, registry_flatten
WITH places AS (
  SELECT codigo_cnes AS facility_id, radians(avg(latitude_estabelecimento_decimo_grau)) AS north, radians(avg(longitude_estabelecimento_decimo_grau)) AS east
  FROM registry_flatten
  WHERE latitude_estabelecimento_decimo_grau BETWEEN -90 AND 90 AND longitude_estabelecimento_decimo_grau BETWEEN -180 AND 180
  GROUP BY codigo_cnes
), located AS (
  SELECT * FROM facility_pressure JOIN places USING (facility_id)
), pairs AS (
  SELECT a.facility_id, a.pressure, b.facility_id AS relief_facility_id, b.pressure AS relief_pressure, b.beds AS relief_beds,
    floor(10 * 2 * 6371 * asin(sqrt(least(1, sin((b.north - a.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2))) + 0.5) / 10 AS distance_km
  FROM located a JOIN located b ON b.pressure < a.pressure
)
SELECT facility_id, row_number() OVER (PARTITION BY facility_id ORDER BY distance_km, relief_facility_id) AS position,
  pressure, relief_facility_id, relief_pressure, relief_beds, distance_km
FROM pairs
QUALIFY position <= 3
