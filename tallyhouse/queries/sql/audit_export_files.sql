-- uses: file_records
SELECT file_id, site,
    CASE
        WHEN header IS NULL THEN 'empty'
        WHEN missing <> [] THEN 'missing_columns'
        WHEN ragged > 0 THEN 'ragged'
        ELSE 'ok'
    END AS status,
    if(status = 'missing_columns', array_to_string(missing, ', '), NULL) AS missing_columns,
    if(status IN ('ok', 'ragged'), len(records) - ragged, 0) AS good_records,
    if(status = 'ragged', ragged, 0) AS ragged_records,
    nullif(min(file_id) OVER (PARTITION BY site, file_bytes), file_id) AS repeat_of
FROM (
    SELECT *, len(list_filter(records, lambda fields: len(fields) <> len(header))) AS ragged
    FROM file_records
)
