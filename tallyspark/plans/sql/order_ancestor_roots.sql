-- uses: current_warehouse_rows
WITH RECURSIVE chained AS (
    SELECT client_id, order_id, min(nullif(ancestor_order_id, '')) AS parent,
           bool_or(is_test IS TRUE) AS is_test
    FROM current_warehouse_rows
    WHERE order_id IS NOT NULL
    GROUP BY client_id, order_id
), descendants AS (
    SELECT client_id, order_id, if(parent IS NULL, 'rooted', 'dangling') AS outcome,
           order_id AS root_order_id, 0 AS depth, is_test AS root_is_test
    FROM chained AS c
    WHERE NOT EXISTS (FROM chained AS p WHERE p.client_id = c.client_id AND p.order_id = c.parent)
    UNION ALL
    SELECT c.client_id, c.order_id, outcome, root_order_id, depth + 1, root_is_test
    FROM descendants AS d
    JOIN chained AS c ON c.client_id = d.client_id AND c.parent = d.order_id
)
SELECT client_id, order_id, coalesce(outcome, 'cycle') AS outcome, root_order_id, depth, root_is_test
FROM chained
LEFT JOIN descendants USING (client_id, order_id)
