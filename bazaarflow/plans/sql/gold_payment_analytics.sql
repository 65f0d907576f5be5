SELECT Payment_Mode, total_transactions, successful_payments, failed_payments, total_refunds, total_transaction_fees,
       round(CAST(failed_payments AS DOUBLE) / total_transactions * 100, 2) AS failure_rate_pct,
       CAST(current_timestamp AS TIMESTAMP) AS _gold_processed_at, 'gold' AS _pipeline_layer
FROM (
    SELECT Payment_Mode,
           count(Payment_ID) AS total_transactions,
           CAST(count(*) FILTER (WHERE Payment_Status = 'Success') AS BIGINT) AS successful_payments,
           CAST(count(*) FILTER (WHERE Payment_Status = 'Failed') AS BIGINT) AS failed_payments,
           CAST(round(sum(CAST(Refund_Amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_refunds,
           CAST(round(sum(CAST(Transaction_Fee AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_transaction_fees
    FROM silver_payments
    GROUP BY Payment_Mode
) g
