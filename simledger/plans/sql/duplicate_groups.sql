SELECT * RENAME (copies AS duplicate_count) FROM records WHERE copies > 1
