SELECT asset_id, message_id, sent_at,
       string_split(trim(payload ->> 'service_state', (FROM blanks)), '@@@@')[1] AS state_code,
       count(*) OVER (PARTITION BY asset_id) AS report_count,
       rtrim(building_name, ' ') AS building_name, rtrim(site_name, ' ') AS site_name
FROM asset_inspections i
LEFT JOIN building b ON b.building_id = i.building_id
LEFT JOIN site s ON s.site_id = i.site_id
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY sent_at DESC, message_id DESC) = 1
