SELECT site_id, site_name, count(*) AS asset_count,
       count(*) FILTER (due < DATE '2024-04-01') AS overdue_count,
       count(*) FILTER (due BETWEEN DATE '2024-04-01' AND DATE '2024-04-30') AS due_soon_count,
       count(*) FILTER (due IS NULL) AS undated_count,
       count(DISTINCT building_id) FILTER (due < DATE '2024-04-01') AS overdue_buildings,
       min(due) FILTER (due < DATE '2024-04-01') AS oldest_due
FROM (SELECT asset_id, building_id, site_id, site_name,
             max(value_date) FILTER (tag = 'next_check') AS due
      FROM dated_current_values GROUP BY ALL)
GROUP BY ALL
