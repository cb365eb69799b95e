-- uses: open_rows
SELECT * FROM open_rows WHERE reason IS NULL
