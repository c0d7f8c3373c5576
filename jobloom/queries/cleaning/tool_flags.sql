SELECT posting_id, has_sql, has_python, has_excel, has_power_bi, has_tableau,
    has_machine_learning, has_statistics, has_aws, has_azure
FROM skill_flags
