SELECT CASE WHEN favorite_color IS NULL THEN json_object('name', name)
            ELSE json_object('name', name, 'favorite_color', favorite_color) END::VARCHAR AS line
FROM users
