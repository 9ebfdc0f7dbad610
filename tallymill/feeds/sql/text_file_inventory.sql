SELECT file_name,
       count(*) AS line_count,
       count(*) FILTER (trim(line_text, ' ') = '') AS blank_lines,
       count(DISTINCT line_text) AS distinct_lines,
       max(length(line_text))::INTEGER AS max_line_length,
       bool_or(line_no = 1 AND starts_with(line_text, chr(65279))) AS has_bom
FROM order_file_lines
GROUP BY file_name
