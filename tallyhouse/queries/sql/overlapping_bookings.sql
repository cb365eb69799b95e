-- uses: booked_slots
SELECT * FROM booked_slots a, LATERAL (
    SELECT count(*) - 1 AS overlap_count,
        count(*) FILTER (b.first_name = a.first_name AND b.last_name = a.last_name) - 1
            AS same_payer_count
    FROM booked_slots b
    WHERE b.court = a.court AND b.starts_at < a.ends_at AND a.starts_at < b.ends_at
)
WHERE overlap_count > 0
