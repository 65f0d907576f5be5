WITH paid AS (
    SELECT p.Payment_ID, max_by(v, v.version_no) AS v
    FROM silver_payments p JOIN order_version_history v ON p.Order_ID = v.Order_ID
    WHERE p.Payment_Date IS NOT NULL AND (v.valid_from IS NULL OR v.valid_from <= p.Payment_Date)
    GROUP BY p.Payment_ID
), refunded AS (
    SELECT p.Payment_ID, max_by(v, v.version_no) AS v
    FROM silver_payments p JOIN order_version_history v ON p.Order_ID = v.Order_ID
    WHERE p.Refund_Date IS NOT NULL AND (v.valid_from IS NULL OR v.valid_from <= p.Refund_Date)
    GROUP BY p.Payment_ID
)
SELECT p.Payment_ID, p.Order_ID, p.Payment_Date, paid.v.version_no AS paid_version, paid.v.Order_Status AS paid_status,
       paid.v.Total_Amount AS paid_total, p.Refund_Date, p.Refund_Amount, refunded.v.version_no AS refund_version,
       refunded.v.Order_Status AS refund_status, refunded.v.Total_Amount AS refund_total
FROM silver_payments p LEFT JOIN paid ON p.Payment_ID = paid.Payment_ID LEFT JOIN refunded ON p.Payment_ID = refunded.Payment_ID
