SELECT * FROM merged_plans
