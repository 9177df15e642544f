WITH bought AS (
    SELECT DISTINCT customer_id, item_id FROM payments
    WHERE item_id IS NOT NULL AND (amount_paid IS NULL OR amount_paid >= 0)
),
buyers AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS common_buyers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.item_id <> b.item_id
    GROUP BY ALL HAVING count(*) >= 2
),
scored AS (
    SELECT p.*, p.common_buyers / (x.n + y.n - p.common_buyers) AS similarity
    FROM pairs p JOIN buyers x ON x.item_id = p.item_id JOIN buyers y ON y.item_id = p.other_item_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_item_id) AS rank,
       other_item_id, common_buyers, similarity
FROM scored QUALIFY rank <= 5
