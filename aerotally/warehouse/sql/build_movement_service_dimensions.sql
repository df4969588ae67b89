SELECT dimension_name, member_id::SMALLINT AS member_id, member_code, min(label) AS member_name,
       member_code IN ('TOTAL', 'COMMERCIAL') AS is_total
FROM (SELECT 'AircraftMovement' AS dimension_name, movement_code AS member_code, movement_en AS label,
             list_position(['ARRIVAL', 'DEPARTURE', 'TOTAL'], movement_code) - 1 AS member_id
      FROM territory_obs
      UNION
      SELECT 'AirService', service_code, service_en,
             list_position(['COMMERCIAL', 'NON_REGULAR', 'OTHER', 'REGULAR'], service_code) - 1
      FROM territory_obs)
WHERE member_id >= 0 GROUP BY ALL
