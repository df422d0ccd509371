SELECT * EXCLUDE (event_no, is_kept) FROM numbered WHERE is_kept
