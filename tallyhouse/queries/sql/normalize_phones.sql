SELECT first_name, last_name, translate(phone, ' /', '') AS phone,
    translate(mobile, ' /', '') AS mobile
FROM roster
