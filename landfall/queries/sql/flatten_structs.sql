SELECT * FROM {{flat_export}}
