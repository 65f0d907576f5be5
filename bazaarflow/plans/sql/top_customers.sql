SELECT Customer_ID, Name, City, Membership_label, total_spend, total_orders, total_returns, customer_segment
FROM gold_customer_performance
WHERE customer_segment = 'HIGH VALUE'
ORDER BY total_spend DESC NULLS LAST, Customer_ID NULLS LAST
LIMIT 10
