-- Every piece of the id list that counts for a request.
WITH typed AS (
    SELECT request_id, split_part(id_type, ' ', 1) AS account_type,
           string_split(CASE id_type WHEN 'SAV ID' THEN sav_id WHEN 'GU ID' THEN gu_id
                            WHEN 'CAV ID' THEN cav_id WHEN 'CR Party ID' THEN cr_party_id END,
                        ',') AS pieces
    FROM requests
)
SELECT request_id, account_type, (generate_subscripts(pieces, 1) - 1)::INT AS position,
       unnest(pieces) AS raw_piece, trim(unnest(pieces), ' ') AS account_id
FROM typed
