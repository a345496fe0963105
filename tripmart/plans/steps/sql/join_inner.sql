-- Every seat row with every notification of its order.
SELECT * FROM tickets_all JOIN dispute_hooks ON ord_id = order_id
