WITH views AS (
    SELECT cms_id, count(*) AS views FROM access_facts WHERE cms_type = 'video' GROUP BY cms_id
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY views DESC, cms_id) AS INTEGER) AS rank, cms_id, views FROM views
)
SELECT rank, cms_id, views FROM ranked WHERE rank <= 10
