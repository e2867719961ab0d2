SELECT category_id, category_rank, click_count, order_count, pay_count FROM shop_ranking
