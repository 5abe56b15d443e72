SELECT pk, raw_data, updated_at, extracted_at FROM latest_payloads WHERE entity = 'order_items'
