WITH mine AS (SELECT DISTINCT region FROM row_entitlements WHERE user_name = 'gerente.sul@corp.example'),
protected AS (
  SELECT 'sales' AS table_name, sale_id AS record_id, region FROM sale_records
  UNION ALL
  SELECT 'customers', customer_id,
         CASE WHEN state IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
              WHEN state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
              WHEN state IN ('DF', 'GO', 'MS', 'MT') THEN 'Centro-Oeste'
              WHEN state IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
              WHEN state IN ('PR', 'RS', 'SC') THEN 'Sul' END
  FROM customer_batches
)
SELECT * FROM protected
WHERE region IN (SELECT region FROM mine WHERE region IS NOT NULL) OR EXISTS (SELECT 1 FROM mine WHERE region = 'ALL')
