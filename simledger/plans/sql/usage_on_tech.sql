SELECT * FROM usage WHERE lower(tech) = '3g'
