-- same as: upsert_ratings
