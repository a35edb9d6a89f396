-- uses: id_pieces
SELECT request_id, position, request_id * 4 AS report_key, account_type, raw_piece, account_id
FROM id_pieces
