WITH counted AS (
    SELECT request_id,
           [len(string_split(coalesce(entries, ''), ','))
            FOR entries IN [sav_id, gu_id, cav_id, contract_id, poc_after_completion_of_analysis,
                            appliance_id, inventory_name]] AS sizes
    FROM requests
)
SELECT request_id, list_max(sizes)::INT AS max_entries,
       ['sav_id', 'gu_id', 'cav_id', 'contract_id', 'poc_after_completion_of_analysis',
        'appliance_id', 'inventory_name'][list_position(sizes, list_max(sizes))] AS longest_list,
       if(max_entries > 11, 'QA Package Info', 'Correct') AS verdict
FROM counted
