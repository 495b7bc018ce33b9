WITH acted AS (
    SELECT folder_date, coalesce(event.message_from, event.user, event.reaction_from) AS actor,
        [event.message_from, event.message_to, event.user, event.reaction_from] AS named
    FROM geo_events
), dormant AS (
    SELECT coalesce(list(actor), []) AS ids FROM (
        SELECT actor FROM acted, period WHERE actor IS NOT NULL
        GROUP BY actor HAVING min(last_day - folder_date) >= 56
    )
), judged AS (
    SELECT folder_date, coalesce(list_contains(ids, actor), false) AS is_deleted,
        list_has_any(named, ids) AS is_affected,
        [id FOR id IN named IF NOT list_contains(ids, id)] AS remaining
    FROM acted, dormant
)
SELECT folder_date, count(*) FILTER (is_deleted) AS deleted,
    count(*) FILTER (is_affected AND NOT is_deleted) AS redacted,
    count(*) FILTER (NOT is_deleted) AS row_count,
    coalesce(len(list_distinct(flatten(list(remaining) FILTER (NOT is_deleted)))), 0) AS users
FROM judged GROUP BY folder_date
