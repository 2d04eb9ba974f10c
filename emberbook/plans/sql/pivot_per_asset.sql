SELECT asset_id, building_id, tenant_id,
       max(value_text) FILTER (tag = 'location') AS location,
       max(value_text) FILTER (tag = 'maker') AS maker,
       max(value_text) FILTER (tag = 'agent') AS agent,
       max(code_text) FILTER (tag = 'agent') AS agent_text,
       max(value_text) FILTER (tag = 'service_state') AS service_state,
       max(code_text) FILTER (tag = 'service_state') AS service_state_text,
       max(value_date) FILTER (tag = 'produced') AS produced,
       max(value_date) FILTER (tag = 'last_check') AS last_check,
       max(value_date) FILTER (tag = 'next_check') AS next_check
FROM dated_current_values
WHERE type_code = 'EXT'
GROUP BY ALL
