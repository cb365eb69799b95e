SELECT if(exported AND COLUMNS(* EXCLUDE (exported)) = '', NULL, COLUMNS(* EXCLUDE (exported))),
    exported
FROM (
    SELECT * EXCLUDE (text), NOT regexp_matches(text, '[^\x00-\xFF]') AS exported
    FROM (SELECT *, concat(*COLUMNS(*)) AS text FROM purchase_ledger)
)
