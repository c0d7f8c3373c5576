SELECT posting_id, key_skills FROM skill_list
