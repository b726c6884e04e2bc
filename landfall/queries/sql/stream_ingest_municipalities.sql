WITH declared AS {{declared_municipalities}}
SELECT * FROM declared
WHERE response_id IN (
    SELECT response_id FROM declared
    EXCEPT ALL
    SELECT response_id FROM declared
    WHERE COLUMNS(* EXCLUDE (response_id, record_no, landing_date)) IS NULL
)
