-- Journal entries sharing a lower-cased word with 'rsync failed', with the number of distinct shared words.
WITH j AS (SELECT updated_at, message, len(list_intersect(list_distinct(regexp_extract_all(lower(message), '[\pL\pN_]+')),
  ['rsync', 'failed'])) AS n FROM journal)
SELECT updated_at, message, n::INT AS shared_tokens FROM j WHERE n > 0
