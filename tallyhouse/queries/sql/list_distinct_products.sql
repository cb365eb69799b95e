-- uses: stream_daily_totals
SELECT first_name, last_name, purchase_date, products FROM stream_daily_totals
