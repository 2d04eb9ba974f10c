SELECT building_id, site_id, building_name, building_type, completed_at, floors, gross_area
FROM building
WHERE lower(building_name) LIKE '%ø%hall%'
   OR lower(rtrim(building_type, ' ')) IN ('school', 'nursery')
      AND (completed_at BETWEEN TIMESTAMP '1995-01-01' AND TIMESTAMP '1999-01-01' OR floors = 3)
