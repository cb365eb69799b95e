-- uses: typed_rows
SELECT * FROM typed_rows WHERE origin = 'export'
