WITH sized AS (SELECT *, count(*) OVER (PARTITION BY contact) AS degree FROM contacts)
SELECT * FROM (
    SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS common_contacts,
        sum(1 / ln(a.degree)) AS score
    FROM sized a JOIN sized b USING (contact) WHERE a.user_id < b.user_id
    GROUP BY ALL HAVING count(*) >= 2
) ANTI JOIN exchanges USING (user_left, user_right)
