SELECT posting_id, has_data_analysis FROM skill_flags
