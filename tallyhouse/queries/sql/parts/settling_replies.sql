-- The replies that accept or refuse, numbered in turn for each kind of document and person.
SELECT kind, first_name, last_name,
    row_number() OVER (PARTITION BY kind, first_name, last_name ORDER BY reply_id) AS turn,
    CASE WHEN status_code = 201 THEN 'delivered' ELSE 'refused' END AS answer,
    CASE WHEN status_code = 201 THEN reply_id END AS remote_id,
    CASE WHEN status_code <> 201 THEN detail END AS reason
FROM service_replies
WHERE status_code IN (201, 400, 409, 422)
