-- Positions 12000 to 14302 of the ordered key list.
SELECT position, key FROM {{_key_entries}} WHERE position >= 12000 AND position < 14303
