WITH split AS (
    SELECT *,
           [nullif(trim(cell, '"'), '')
            FOR cell IN regexp_extract_all(
                if(line_no = 1, ltrim(line_text, chr(65279)), line_text) || ',',
                '("[^"]*"|[^,]*),',
                1
            )] AS cells
    FROM order_file_lines
), typed AS (
    SELECT *,
           try_cast(regexp_extract(cells[1], '^[+-]?[0-9]+$') AS BIGINT) AS order_id,
           try_strptime(cells[2], '%m/%d/%Y')::DATE AS order_date,
           try_cast(regexp_extract(cells[8], '^[+-]?[0-9]+$') AS INTEGER) AS price,
           try_cast(regexp_extract(cells[9], '^[+-]?[0-9]+$') AS INTEGER) AS quantity
    FROM split
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
), labelled AS (
    SELECT 'product_category' AS dimension, cells[5] AS label, * FROM typed
    UNION ALL SELECT 'brand', cells[7], * FROM typed
    UNION ALL SELECT 'city', cells[11], * FROM typed
    UNION ALL SELECT 'payment_mode', cells[10], * FROM typed
    UNION ALL SELECT 'order_month', month(order_date)::VARCHAR, * FROM typed
)
SELECT dimension, label,
       count(order_id) AS order_count,
       count(price::BIGINT * quantity) AS sales_count,
       sum(price::BIGINT * quantity)::BIGINT AS total_sales
FROM labelled
GROUP BY ALL
