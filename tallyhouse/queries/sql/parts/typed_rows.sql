-- Purchase rows of every origin, typed, validated and with the values that they are compared by.
-- uses: merge_overlapping_exports
SELECT *,
    CAST(purchase_time AS DATE) AS purchase_date,
    CASE
        WHEN first_name IS NULL OR last_name IS NULL OR purchased_at IS NULL OR product IS NULL
            THEN 'missing_field'
        WHEN purchase_time IS NULL THEN 'bad_date'
        WHEN price IS NULL THEN 'bad_price'
        WHEN quantity IS NULL THEN 'bad_quantity'
    END AS reason,
    list_transform(texts, lambda v: coalesce('=' || v, 'null')) AS as_text,
    list_transform(texts, lambda v: coalesce(
        CASE WHEN regexp_full_match(v, ' *[+-]?\d+(\.\d+)? *')
            THEN CAST(TRY_CAST(trim(v, ' ') AS DECIMAL(38, 6)) AS VARCHAR) END,
        '=' || v,
        'null'
    )) AS by_value
FROM (
    SELECT *,
        [first_name, last_name, purchased_at, product, quantity_text, price_text, note, paid_status]
            AS texts,
        CASE WHEN regexp_full_match(purchased_at, '\d\d?\.\d\d?\.\d{4} ([01]?\d|2[0-3]):[0-5]?\d')
            AND NOT contains(purchased_at, '.0000 ')
            THEN try_strptime(purchased_at, '%d.%m.%Y %H:%M') END AS purchase_time,
        CASE WHEN regexp_full_match(price_text, ' *[+-]?\d+([.,]\d+)? *')
            THEN TRY_CAST(replace(trim(price_text, ' '), ',', '.') AS DECIMAL(18, 2)) END AS price,
        CASE WHEN regexp_full_match(quantity_text, ' *[+-]?\d+(\.\d+)? *')
            THEN TRY_CAST(regexp_extract(quantity_text, '-?\d+') AS INTEGER) END AS quantity
    FROM (
        SELECT 'export' AS origin, * FROM purchases
        UNION ALL BY NAME
        SELECT 'ledger' AS origin, * FROM purchase_ledger
        UNION ALL BY NAME
        SELECT 'files' AS origin, * FROM merge_overlapping_exports
    )
)
