SELECT order_item_id, revenue FROM sales_lines WHERE NOT revenue > 0
