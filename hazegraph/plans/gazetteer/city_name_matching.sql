SELECT country, city, city_id, matched_name, edits FROM matched_names
