SELECT Payment_Mode, total_transactions, successful_payments, failed_payments, failure_rate_pct, total_refunds
FROM gold_payment_analytics
ORDER BY failure_rate_pct DESC NULLS LAST, Payment_Mode NULLS LAST
