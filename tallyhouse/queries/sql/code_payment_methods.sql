SELECT first_name, last_name, payment_type,
    CASE payment_type WHEN 'Lastschrift' THEN 1 WHEN 'Rechnung' THEN 2 ELSE 4 END AS payment_method
FROM roster
