WITH listed AS (
    SELECT posting_id, unnest(list_append(skill_list, '')) AS skill FROM skill_list
), flags AS (
    SELECT posting_id,
        max(regexp_matches(skill, 'data analysis|analytics|data analyst'))::INT AS is_data_role,
        max(skill LIKE '%sql%')::INT AS has_sql,
        max(skill LIKE '%python%')::INT AS has_python,
        max(skill LIKE '%excel%')::INT AS has_excel,
        max(skill LIKE '%power bi%')::INT AS has_power_bi,
        max(skill LIKE '%tableau%')::INT AS has_tableau,
        max(skill LIKE '%machine learning%')::INT AS has_machine_learning,
        max(skill LIKE '%statistics%')::INT AS has_statistics,
        max(skill LIKE '%aws%')::INT AS has_aws,
        max(skill LIKE '%azure%')::INT AS has_azure,
        max(regexp_matches(skill, 'visualization|dashboard|reporting'))::INT
            AS has_data_visualization,
        max(skill = 'data analysis')::INT AS has_data_analysis
    FROM listed
    GROUP BY posting_id
)
SELECT *,
    has_sql + has_python + has_excel AS core_tools_score,
    has_power_bi + has_tableau AS bi_tools_score,
    has_machine_learning + has_statistics AS advanced_score,
    has_aws + has_azure AS cloud_score
FROM flags
