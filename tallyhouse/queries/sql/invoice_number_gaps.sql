-- uses: sequences
SELECT series,
    lag(sequence, 1, 0) OVER (PARTITION BY series ORDER BY sequence) + 1 AS gap_from,
    sequence - 1 AS gap_to,
    gap_to - gap_from + 1 AS missing
FROM (SELECT DISTINCT series, sequence FROM sequences WHERE sequence >= 1)
QUALIFY missing > 0
