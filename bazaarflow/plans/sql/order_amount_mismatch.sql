SELECT Order_ID, Total_Amount, expected_total, Total_Amount - expected_total AS difference
FROM (
    SELECT Order_ID, Total_Amount,
           Quantity * Unit_Price - Discount_Amount + Tax_Amount + Shipping_Charge AS expected_total
    FROM silver_orders
    WHERE Quantity IS NOT NULL AND Unit_Price IS NOT NULL AND Discount_Amount IS NOT NULL AND Tax_Amount IS NOT NULL
      AND Shipping_Charge IS NOT NULL AND Total_Amount IS NOT NULL
) t
WHERE abs(Total_Amount - expected_total) > 1.00
