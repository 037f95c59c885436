-- The outcomes of each CSV file's lines.
-- uses: checked_csv_lines
SELECT file_name, count(names) > 0 AS header_ok,
       count(*) FILTER (outcome = 'blank') AS blank_lines,
       count(*) FILTER (outcome NOT IN ('header', 'blank')) AS records,
       count(*) FILTER (outcome = 'bad_header') AS bad_header,
       count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
       count(*) FILTER (outcome = 'bad_value') AS bad_value,
       count(*) FILTER (outcome = 'accepted') AS accepted
FROM checked_csv_lines
GROUP BY file_name
