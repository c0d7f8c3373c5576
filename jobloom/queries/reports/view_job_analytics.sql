SELECT experience_level, salary_lpa_min, has_sql, has_python, has_excel, has_power_bi, has_tableau,
    has_machine_learning, has_statistics, has_aws, has_azure, has_data_visualization,
    core_tools_score, bi_tools_score, advanced_score, cloud_score
FROM clean_jobs
