SELECT skill, demand FROM skill_demand_ranked
