SELECT Payment_ID, Order_ID, trim(Payment_Mode, ' ') AS Payment_Mode, trim(Payment_Status, ' ') AS Payment_Status,
       CASE WHEN regexp_full_match(Payment_Date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN CAST(try_strptime(Payment_Date, '%d-%m-%Y') AS DATE) END AS Payment_Date,
       CASE WHEN regexp_extract(regexp_replace(Transaction_Fee_Rs, '[₹,]', '', 'g'),
                                '^[ \t\n\r\f]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))[ \t\n\r\f]*$', 1) <> ''
            THEN CAST(regexp_extract(regexp_replace(Transaction_Fee_Rs, '[₹,]', '', 'g'),
                                     '^[ \t\n\r\f]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))[ \t\n\r\f]*$', 1) AS DOUBLE)
       END AS Transaction_Fee,
       CASE WHEN regexp_extract(regexp_replace(Refund_Amount_Rs, '[₹,]', '', 'g'),
                                '^[ \t\n\r\f]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))[ \t\n\r\f]*$', 1) <> ''
            THEN CAST(regexp_extract(regexp_replace(Refund_Amount_Rs, '[₹,]', '', 'g'),
                                     '^[ \t\n\r\f]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))[ \t\n\r\f]*$', 1) AS DOUBLE)
       END AS Refund_Amount,
       CASE WHEN Refund_Date = 'NA' THEN NULL
            WHEN regexp_full_match(Refund_Date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN CAST(try_strptime(Refund_Date, '%d-%m-%Y') AS DATE) END AS Refund_Date,
       Remarks
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY Payment_ID
        ORDER BY Order_ID NULLS FIRST, Payment_Mode NULLS FIRST, Payment_Status NULLS FIRST, Payment_Date NULLS FIRST,
                 Transaction_Fee_Rs NULLS FIRST, Refund_Amount_Rs NULLS FIRST, Refund_Date NULLS FIRST,
                 Remarks NULLS FIRST) AS rn
    FROM raw_payments
) d
WHERE rn = 1
