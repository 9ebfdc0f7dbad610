WITH split AS (
    SELECT *,
           [nullif(trim(cell, '"'), '')
            FOR cell IN regexp_extract_all(
                if(line_no = 1, ltrim(line_text, chr(65279)), line_text) || ',',
                '("[^"]*"|[^,]*),',
                1
            )] AS cells
    FROM order_file_lines
)
SELECT file_name, line_no,
       cells[1] AS c0, cells[2] AS c1, cells[3] AS c2, cells[4] AS c3, cells[5] AS c4,
       cells[6] AS c5, cells[7] AS c6, cells[8] AS c7, cells[9] AS c8, cells[10] AS c9,
       cells[11] AS c10
FROM split
WHERE trim(line_text, ' ') <> ''
