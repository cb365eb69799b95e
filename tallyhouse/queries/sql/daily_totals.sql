-- uses: stream_daily_totals
SELECT * EXCLUDE (products) FROM stream_daily_totals
