SELECT certificates, count(*) AS debtors FROM (
    SELECT fk_devedor, count(*) AS certificates FROM bridge GROUP BY 1) GROUP BY 1
