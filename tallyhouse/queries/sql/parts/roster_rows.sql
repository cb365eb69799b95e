SELECT *, regexp_replace(trim(postcode_text, ' '), '\.0$', '') AS postcode FROM roster
