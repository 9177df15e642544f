SELECT name, favorite_color FROM users
