WITH bodies AS (
    SELECT sku, from_json(CASE WHEN json_valid(body) THEN body END, '{"ItemWarehouseInfoCollection": [
        {"WarehouseCode": "VARCHAR", "InStock": "DECIMAL(18,4)", "Committed": "DECIMAL(18,4)"}]}') AS parsed
    FROM erp_stock),
entries AS (
    SELECT sku, unnest(parsed.ItemWarehouseInfoCollection) AS e,
           generate_subscripts(parsed.ItemWarehouseInfoCollection, 1) AS place
    FROM bodies)
SELECT sku, upper(e.WarehouseCode) AS warehouse,
       CAST(coalesce(e.InStock, 0) AS DECIMAL(18, 4)) AS in_stock,
       CAST(coalesce(e.Committed, 0) AS DECIMAL(18, 4)) AS committed,
       CAST(coalesce(e.InStock, 0) - coalesce(e.Committed, 0) AS DECIMAL(18, 4)) AS available
FROM entries
WHERE e.WarehouseCode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku, upper(e.WarehouseCode) ORDER BY place) = 1
