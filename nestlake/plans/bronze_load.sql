-- Every readable file fully flattened: each of its info rows with each of its innings rows.
-- uses: flat_info, flat_innings
SELECT * EXCLUDE (file_path) FROM flat_info JOIN flat_innings USING (file_path)
