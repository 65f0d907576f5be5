SELECT Customer_ID, Name, Age, trim(Gender, ' ') AS Gender, trim(City, ' ') AS City, trim(State, ' ') AS State,
       trim(Membership_label, ' ') AS Membership_label, Loyalty_Points,
       CASE WHEN contains(Preferred_Device, 'Mobile') THEN 'Mobile App'
            WHEN contains(Preferred_Device, 'Desktop') THEN 'Desktop Site'
            ELSE 'Unknown' END AS Preferred_Device
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY Customer_ID
        ORDER BY Name NULLS FIRST, Age NULLS FIRST, Gender NULLS FIRST, City NULLS FIRST, State NULLS FIRST,
                 Membership_label NULLS FIRST, Loyalty_Points NULLS FIRST, Preferred_Device NULLS FIRST) AS rn
    FROM raw_customers
) d
WHERE rn = 1
