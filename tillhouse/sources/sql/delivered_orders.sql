-- Every distinct delivery of orders, typed.
SELECT pk AS order_id,
       $customerId AS customer_id,
       $storeId AS store_id,
       $employeeId AS employee_id,
       $status AS status,
       $discountCode AS discount_code,
       @money($discountAmount) AS discount_amount,
       @money($totalAmount) AS total_amount,
       @time($orderedAt) AS ordered_at,
       @time($paidAt) AS paid_at,
       @time($shippedAt) AS shipped_at,
       @time($deliveredAt) AS delivered_at,
       @time($cancelledAt) AS cancelled_at,
       cancelled_at IS NOT NULL AS is_deleted,
       @time($createdAt) AS created_at,
       @time($updatedAt) AS updated_at,
       @utc(_extracted_at) AS extracted_at
FROM (SELECT DISTINCT pk, _extracted_at, @object(raw_data) AS doc FROM raw_orders)
