SELECT * EXCLUDE (load_date) FROM daily_facts WHERE load_date = '2025-05-31'
