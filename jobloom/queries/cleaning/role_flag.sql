SELECT posting_id, is_data_role FROM skill_flags
