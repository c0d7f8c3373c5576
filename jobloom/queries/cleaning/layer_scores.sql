SELECT posting_id, core_tools_score, bi_tools_score, advanced_score, cloud_score FROM skill_flags
