SELECT drawer, store_no, duty_type,
       CAST(row_number() OVER (PARTITION BY drawer, store_no, duty_type ORDER BY spelling) AS INTEGER)
           AS priority,
       trim(spelling, E' \t\r\n') AS warehouse
FROM (SELECT upper(drawer) AS drawer, store_no, upper(duty_type) AS duty_type,
             upper(trim(warehouse, E' \t\r\n')) AS code, min(warehouse) AS spelling
      FROM store_map GROUP BY ALL)
