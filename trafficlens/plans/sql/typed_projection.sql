SELECT CAST(item_id AS BIGINT) AS value FROM payments
