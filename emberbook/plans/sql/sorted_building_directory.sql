SELECT building_id,
       row_number() OVER (ORDER BY translate(lower(municipality), 'æøå', 'åæø') NULLS FIRST,
                                   translate(lower(building_name), 'æøå', 'åæø') NULLS FIRST,
                                   building_id) AS sort_position,
       municipality, building_name
FROM (SELECT building_id, rtrim(municipality, ' ') AS municipality,
             rtrim(building_name, ' ') AS building_name
      FROM building)
