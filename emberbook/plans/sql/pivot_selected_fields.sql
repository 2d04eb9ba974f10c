SELECT building_name, site_name, type_code, type_text,
       max(value_text) FILTER (label = 'Room no.') AS room_no,
       max(value_text) FILTER (label = 'Location') AS location,
       max(value_text) FILTER (label = 'Flow l/min') AS flow,
       max(value_text) FILTER (label = 'Hose Ø [mm]') AS hose_diameter
FROM linked_values
WHERE lower(building_name) LIKE '%st%'
GROUP BY ALL
