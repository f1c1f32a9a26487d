SELECT * FROM sale_records QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY updated_at DESC, ingested_at DESC, source_file DESC, sale_date DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST, state DESC NULLS LAST, region DESC NULLS LAST, channel DESC NULLS LAST) = 1
