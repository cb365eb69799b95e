-- uses: booking_rows
SELECT non_payer, year, sum(games)::BIGINT AS visits, sum(paid)::DECIMAL(18, 2) AS fees,
    count(*) AS hosts,
    first(first_name ORDER BY games DESC, first_name, last_name) AS host_first_name,
    first(last_name ORDER BY games DESC, first_name, last_name) AS host_last_name
FROM (
    SELECT non_payer, year(booking_date)::INTEGER AS year, first_name, last_name,
        count(*) AS games, sum(price) AS paid
    FROM booking_rows
    WHERE reason IS NULL AND paid_status IN ('Gezahlt', 'Nicht gezahlt')
    GROUP BY ALL
)
GROUP BY ALL
