SELECT payment_id, order_id, amount_paid, payment_status,
       (payment_status <> 'refund') IS TRUE AS already_flagged
FROM stg_payments refund
WHERE amount_paid < 0
  AND NOT EXISTS (FROM stg_payments p WHERE p.order_id = refund.order_id AND p.amount_paid > 0)
