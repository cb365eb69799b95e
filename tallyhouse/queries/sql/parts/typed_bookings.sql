-- Booking rows of both origins, typed, validated and with the values that they are compared by.
SELECT *,
    strftime(booking_date, '%d.%m.%Y') || ' ' || start_time AS label,
    CASE
        WHEN booking_date IS NULL OR start_time IS NULL OR end_time IS NULL THEN 'bad_date'
        WHEN price IS NULL THEN 'bad_price'
        WHEN first_name IS NULL OR non_payer IS NULL THEN 'bad_players'
    END AS reason,
    list_transform(
        [CAST(booking_date AS VARCHAR), start_text, end_text, players, duration, price_text,
            paid_status, court],
        lambda v: coalesce(
            CASE WHEN regexp_full_match(v, ' *[+-]?\d+(\.\d+)? *')
                THEN CAST(TRY_CAST(trim(v, ' ') AS DECIMAL(38, 6)) AS VARCHAR) END,
            '=' || v,
            'null'
        )
    ) AS by_value
FROM (
    SELECT *,
        list_transform([start_text, end_text], lambda v:
            CASE WHEN regexp_full_match(v, '([01]?\d|2[0-3]):[0-5]?\d Uhr')
                THEN strftime(try_strptime(v, '%H:%M Uhr'), '%H:%M:%S') END
        ) AS times,
        times[1] AS start_time,
        times[2] AS end_time,
        CASE WHEN regexp_full_match(price_text, ' *[+-]?\d+([.,]\d+)? *')
            THEN TRY_CAST(replace(trim(price_text, ' '), ',', '.') AS DECIMAL(18, 2)) END AS price,
        string_split(replace(replace(replace(players, '  ', ' '), '; ', ';'), ' ;', ';'), ';')
            AS entries,
        entries[1] AS payer,
        entries[2] AS non_payer,
        regexp_extract(
            payer, '(?s)^([^\pZ\t-\r\x85]+)[\pZ\t-\r\x85]+([^\pZ\t-\r\x85].*)$', ['word', 'rest']
        ) AS words,
        nullif(words['word'], '') AS first_name,
        nullif(replace(words['rest'], '- ', '-'), '') AS last_name
    FROM (
        SELECT 'export' AS origin, * FROM court_bookings
        UNION ALL
        SELECT 'ledger', * FROM booking_ledger
    )
)
