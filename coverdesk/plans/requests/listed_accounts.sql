-- uses: id_pieces
SELECT DISTINCT request_id, account_id, account_type FROM id_pieces WHERE account_id != ''
