-- Every version of every order item; among those of a key, the least precedence wins.
SELECT *, order_id IS NULL OR item_id IS NULL AS keyless,
       row_number() OVER (
           PARTITION BY order_id, item_id
           ORDER BY landed_on DESC, order_status DESC, payment_method DESC, total_amount DESC,
                    transaction_timestamp DESC, customer_id DESC, name DESC, price DESC,
                    quantity DESC, category DESC, brand DESC, color DESC
       ) AS precedence
FROM order_items
