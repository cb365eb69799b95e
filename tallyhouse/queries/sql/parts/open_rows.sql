-- uses: export_rows, ledger_rows
SELECT * FROM export_rows ANTI JOIN ledger_rows USING (by_value)
WHERE paid_status = 'Nicht gezahlt'
