-- uses: roster_rows
SELECT first_name, last_name, postcode_text, postcode FROM roster_rows
