SELECT unnest(['customers', 'products', 'stores', 'employees', 'payment_methods', 'orders',
               'order_items', 'payments', 'inventory_movements']) AS entity
