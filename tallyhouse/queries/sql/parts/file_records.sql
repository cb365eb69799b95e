-- Each download as its header and its records, both split into unquoted fields.
SELECT file_id, site, exported_at, file_bytes, lines[1] AS header, lines[2:] AS records,
    list_filter(
        ['Vorname', 'Nachname', 'Kaufdatum', 'Getränk', 'Anzahl', 'Preis', 'Gezahlt'],
        lambda name: NOT list_contains(lines[1], name)
    ) AS missing
FROM (
    SELECT *,
        list_transform(
            list_filter(
                regexp_extract_all(text || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1),
                lambda line: line <> ''
            ),
            lambda line: list_transform(
                regexp_extract_all(line || ';', '((?:"[^"]*"|[^";])*);', 1),
                lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            )
        ) AS lines
    FROM (
        SELECT *, array_to_string(
            list_transform(
                regexp_extract_all(hex(file_bytes), '..'), lambda byte: chr(('0x' || byte)::INTEGER)
            ), ''
        ) AS text
        FROM export_files
    )
)
