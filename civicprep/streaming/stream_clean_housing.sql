SELECT * FROM @cleaned_raw_housing
