SELECT coalesce(
    CASE WHEN regexp_full_match(COLUMNS(*), ' *[+-]?\d+(\.\d+)? *')
        THEN rtrim(rtrim(TRY_CAST(trim(COLUMNS(*), ' ') AS DECIMAL(38, 6))::VARCHAR, '0'), '.') END,
    COLUMNS(*)
)
FROM purchase_ledger
