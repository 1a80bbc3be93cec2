SELECT * FROM stg_components
