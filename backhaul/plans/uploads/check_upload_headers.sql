SELECT upload_id, status, array_to_string(names, ',') AS problem_columns FROM upload_verdicts
