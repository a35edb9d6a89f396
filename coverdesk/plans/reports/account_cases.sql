-- One row per case row and account that owns it; parties own the cases of the global view.
SELECT id AS account_id, flag AS account_type FROM support_cases WHERE flag != 'CR'
UNION ALL
SELECT party_id::VARCHAR, 'CR' FROM support_cases WHERE flag = 'GU'
