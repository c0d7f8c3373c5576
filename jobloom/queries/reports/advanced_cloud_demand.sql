SELECT count(*) FILTER (has_machine_learning = 1) AS ml_jobs,
    count(*) FILTER (has_aws = 1) AS aws_jobs,
    count(*) FILTER (has_azure = 1) AS azure_jobs
FROM skill_flags
