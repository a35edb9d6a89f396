-- uses: dated_lines
SELECT product_id, ldos, support_end, if(ended, 'Y', 'N') AS ended_flag, count(*) AS line_count
FROM dated_lines
GROUP BY ALL
