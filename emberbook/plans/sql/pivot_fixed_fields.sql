SELECT building_name, building_ref, site_name, site_ref, type_code, type_text,
       max(value_text) FILTER (label = 'Location' AND NOT is_coded) AS location,
       max(value_text) FILTER (label = 'Size' AND NOT is_coded) AS size,
       first(value_text || '-@-@-' || coalesce(code_text, '')
             ORDER BY value_text DESC NULLS LAST, code_text DESC NULLS LAST)
         FILTER (label = 'Nozzle' AND is_coded) AS nozzle
FROM linked_values
GROUP BY ALL
