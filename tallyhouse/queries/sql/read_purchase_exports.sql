-- uses: file_records
SELECT file_id, site,
    nullif(fields[list_position(header, 'Vorname')], '') AS first_name,
    nullif(fields[list_position(header, 'Nachname')], '') AS last_name,
    nullif(fields[list_position(header, 'Kaufdatum')], '') AS purchased_at,
    nullif(fields[list_position(header, 'Getränk')], '') AS product,
    nullif(fields[list_position(header, 'Anzahl')], '') AS quantity_text,
    nullif(fields[list_position(header, 'Preis')], '') AS price_text,
    nullif(fields[list_position(header, 'Gezahlt')], '') AS paid_status,
    nullif(fields[list_position(header, 'Notiz')], '') AS note
FROM (SELECT file_id, site, header, unnest(records) AS fields FROM file_records WHERE missing = [])
WHERE len(fields) = len(header)
