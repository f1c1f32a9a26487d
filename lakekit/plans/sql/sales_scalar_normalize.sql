WITH d AS (SELECT DISTINCT * FROM sale_records),
x AS (SELECT *, coalesce(
        CASE WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END,
        CASE WHEN regexp_full_match(sale_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(sale_date, '%d/%m/%Y')::DATE END,
        CASE WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(sale_date, '%Y-%m-%dT%H:%M:%S')::DATE END
      ) AS sale_day FROM d)
SELECT sale_id, source_file, updated_at, sale_day, CAST(year(sale_day) AS INT) AS year, CAST(month(sale_day) AS INT) AS month,
       CAST(day(sale_day) AS INT) AS day_of_month, CAST(dayofweek(sale_day) AS INT) AS day_of_week,
       CAST(date_trunc('month', sale_day) AS DATE) AS month_start,
       CAST(CAST(date_trunc('month', sale_day) AS DATE) - INTERVAL 1 day AS DATE) AS prev_month_end,
       CAST(floor(epoch(updated_at)) AS BIGINT) AS updated_epoch, upper(trim(state)) AS state_clean,
       substr(source_file, 15, 10) AS file_day, string_split(source_file, '/') AS file_parts,
       strftime(updated_at, '%Y%m%d_%H%M%S') AS stamp
FROM x
