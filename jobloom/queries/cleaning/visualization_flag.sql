SELECT posting_id, has_data_visualization FROM skill_flags
