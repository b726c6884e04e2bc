SELECT DISTINCT *, DATE '2026-01-05' AS ingestion_date FROM nested_municipalities
