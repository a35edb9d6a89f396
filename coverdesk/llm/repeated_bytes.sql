-- uses: texts_without_repeats
SELECT doc_id, n_bytes, n_removed, n_spans, kept_sha256
FROM texts_without_repeats
