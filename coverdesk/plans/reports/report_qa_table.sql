-- uses: ib_attributes, service_list_price, upgrade_eligible_value
WITH checked AS (
    SELECT request_id, request_id * 4 AS report_key, customer_name,
           if(ib_value < 0, 'Incorrect', 'Correct') AS ib_value_check,
           if(coverage_pct BETWEEN 0 AND 100, 'Correct', 'Incorrect') AS coverage_check,
           if(major_renewal != '', 'Correct', 'Empty Value') AS renewal_check,
           CASE WHEN list_price < 0 THEN 'Negative Value' WHEN list_price >= 0 THEN 'Correct' END
               AS list_price_check,
           CASE WHEN current_length >= 8 THEN 'Big value' WHEN current_length < 8 THEN 'Correct' END
               AS current_length_check,
           CASE WHEN level2_length >= 8 THEN 'Big value' WHEN level2_length < 8 THEN 'Correct' END
               AS level2_length_check
    FROM ib_attributes
    JOIN requests USING (request_id)
    LEFT JOIN service_list_price USING (request_id)
    LEFT JOIN upgrade_eligible_value USING (request_id)
)
SELECT *, if(list_distinct(['Correct', *COLUMNS('_check$')]) = ['Correct'], 'green', 'red') AS colour
FROM checked
