-- needs: capacity_indicator
SELECT CAST(row_number() OVER (ORDER BY public_bed_share DESC NULLS LAST, municipality_id) AS INTEGER) AS rank,
       municipality_id, public_bed_share, public_beds, beds, pressure
FROM capacity_indicator
