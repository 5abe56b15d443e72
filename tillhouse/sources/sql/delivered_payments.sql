-- Every distinct delivery of payments, typed.
SELECT pk AS payment_id,
       $orderId AS order_id,
       $customerId AS customer_id,
       $paymentMethodId AS payment_method_id,
       @money($amountPaid) AS amount_paid,
       $currency AS currency,
       $status AS payment_status,
       $paymentType AS payment_type,
       $reference AS reference,
       @time($paidAt) AS paid_at,
       CASE WHEN amount_paid IS NULL OR amount_paid > 0 THEN 'valid'
            WHEN amount_paid = 0 THEN 'zero_amount'
            WHEN coalesce(payment_status, 'refund') = 'refund' THEN 'valid'
            ELSE 'unexplained_negative' END AS payment_flag,
       @time($createdAt) AS created_at,
       @time($updatedAt) AS updated_at,
       @utc(_extracted_at) AS extracted_at
FROM (SELECT DISTINCT pk, _extracted_at, @object(raw_data) AS doc FROM raw_payments)
