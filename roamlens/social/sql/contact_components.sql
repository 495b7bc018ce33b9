WITH RECURSIVE reach(user_id, origin) AS (
    SELECT user_id, user_id FROM contacts
    UNION
    SELECT contact, origin FROM reach JOIN contacts USING (user_id) WHERE origin < contact
)
SELECT user_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach GROUP BY user_id
