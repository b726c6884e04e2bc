SELECT DISTINCT * EXCLUDE (row_id, landing_date, landed_at), landing_date AS ingestion_date
FROM landed_states WHERE landing_date = (SELECT max(landing_date) FROM landed_states)
