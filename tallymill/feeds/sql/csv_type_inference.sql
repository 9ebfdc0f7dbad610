WITH split AS (
    SELECT *,
           [nullif(trim(cell, '"'), '')
            FOR cell IN regexp_extract_all(
                if(line_no = 1, ltrim(line_text, chr(65279)), line_text) || ',',
                '("[^"]*"|[^,]*),',
                1
            )] AS cells
    FROM order_file_lines
), spread AS (
    SELECT file_name, line_no, line_text,
           generate_subscripts(cells, 1)::INTEGER AS position, unnest(cells) AS cell
    FROM split
), judged AS (
    SELECT file_name, position,
           regexp_extract(cell, '^[+-]?[0-9]+$') AS whole,
           regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AS is_number,
           length(cell) = 10 AND try_strptime(cell, '%Y-%m-%d') IS NOT NULL AS is_date,
           length(cell) = 19 AND try_strptime(cell, '%Y-%m-%d %H:%M:%S') IS NOT NULL AS is_time
    FROM spread
    WHERE line_no <> 1 AND trim(line_text, ' ') <> '' AND cell IS NOT NULL
), fitting AS (
    SELECT file_name, position,
           CASE WHEN bool_and(try_cast(whole AS INTEGER) IS NOT NULL) THEN 'int'
                WHEN bool_and(try_cast(whole AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(is_number) THEN 'double'
                WHEN bool_and(is_date) THEN 'date'
                WHEN bool_and(is_date OR is_time) THEN 'timestamp' END AS narrowest
    FROM judged
    GROUP BY ALL
)
SELECT file_name, position,
       coalesce(cell, '') AS column_name, coalesce(narrowest, 'string') AS inferred_type
FROM spread LEFT JOIN fitting USING (file_name, position)
WHERE line_no = 1
