SELECT line_id, file_name, line_no,
    CASE WHEN regexp_full_match(coalesce(line_text, ''), '[[:space:]]*') THEN 'blank'
         WHEN g.ip = '' THEN 'bad_format' ELSE 'bad_time' END AS reason,
    line_text
FROM matched_lines ANTI JOIN requests USING (line_id)
