SELECT tenant_id,
       (row_number() OVER (PARTITION BY tenant_id ORDER BY defect_count DESC, building_id))::INT
         AS rank_no,
       building_id, building_name, assessed_count, defect_count,
       defect_count / assessed_count AS defect_share
FROM (SELECT tenant_id, building_id, building_name, count(*) AS assessed_count,
             count(*) FILTER (value_text IN ('B', 'C', 'K')) AS defect_count
      FROM current_values
      WHERE tag = 'service_state' AND value_text <> ''
      GROUP BY ALL)
WHERE defect_count > 0
QUALIFY rank_no <= 10
