SELECT count(*) FILTER (lower(tech) = '3g') AS total_3g_events FROM usage
