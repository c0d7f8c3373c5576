SELECT skill, pct FROM skill_demand_ranked
