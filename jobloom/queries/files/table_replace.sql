SELECT * FROM load_jobs_table
