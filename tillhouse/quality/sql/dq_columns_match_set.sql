WITH actual AS (
    SELECT upper(field) AS column_name, count(DISTINCT pk) AS records,
           min(extracted_at) AS first_seen
    FROM (SELECT *, unnest(json_keys(doc)) AS field FROM all_deliveries WHERE entity = 'orders')
    GROUP BY 1
), expected AS (
    SELECT upper(unnest(['id', 'customerId', 'storeId', 'employeeId', 'status', 'discountCode',
        'discountAmount', 'totalAmount', 'orderedAt', 'pendingAt', 'paidAt', 'shippedAt',
        'deliveredAt', 'cancelledAt', 'createdAt', 'updatedAt'])) AS column_name
)
SELECT column_name, 'unexpected' AS problem, records AS record_count, first_seen
FROM actual ANTI JOIN expected USING (column_name)
UNION ALL
SELECT column_name, 'missing', 0, NULL FROM expected ANTI JOIN actual USING (column_name)
