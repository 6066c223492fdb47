SELECT order_id,
       CASE WHEN list_count(prices) = len(prices) THEN coalesce(list_sum(prices), 0)::BIGINT END
           AS order_total
FROM (SELECT order_id, [item.price FOR item IN items] AS prices FROM priced_baskets)
