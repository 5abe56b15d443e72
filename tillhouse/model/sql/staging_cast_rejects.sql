WITH typed_fields (entity, field_name, expected_type) AS (
    SELECT entity, unnest(['createdAt', 'updatedAt']), 'time' FROM entity_names
    UNION ALL
    SELECT entity, unnest(fields), kind
    FROM (VALUES
        ('customers', 'bool', ['isDeleted']),
        ('customers', 'time', ['effectiveFrom', 'registeredAt']),
        ('products', 'money', ['costPrice', 'sellingPrice']),
        ('products', 'bool', ['isDeleted']),
        ('products', 'time', ['effectiveFrom']),
        ('stores', 'date', ['openedDate']),
        ('employees', 'date', ['hiredDate']),
        ('employees', 'bool', ['isDeleted']),
        ('payment_methods', 'bool', ['isDigital']),
        ('orders', 'money', ['discountAmount', 'totalAmount']),
        ('orders', 'time', ['orderedAt', 'paidAt', 'shippedAt', 'deliveredAt', 'cancelledAt']),
        ('order_items', 'int', ['quantity']),
        ('order_items', 'money', ['unitPrice', 'lineTotal']),
        ('order_items', 'pct', ['discountPct']),
        ('payments', 'money', ['amountPaid']),
        ('payments', 'time', ['paidAt']),
        ('inventory_movements', 'int', ['quantity']),
        ('inventory_movements', 'time', ['movedAt'])
    ) t (entity, kind, fields)
), sent AS (
    SELECT entity, pk, field_name, expected_type, doc ->> field_name AS raw_value
    FROM latest_payloads JOIN typed_fields USING (entity)
)
FROM sent
WHERE raw_value IS NOT NULL
  AND CASE expected_type
      WHEN 'int' THEN @int(raw_value) IS NULL
      WHEN 'bool' THEN @bool(raw_value) IS NULL
      WHEN 'money' THEN @money(raw_value) IS NULL
      WHEN 'pct' THEN @pct(raw_value) IS NULL
      WHEN 'time' THEN @time(raw_value) IS NULL
      WHEN 'date' THEN @date(raw_value) IS NULL END
UNION ALL
SELECT entity, pk, '$', 'object', raw_data FROM latest_payloads WHERE doc IS NULL
