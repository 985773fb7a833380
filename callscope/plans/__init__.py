"""Jobs over the contact tables. Each public job takes (spark, folder) -- the folder holding
the Parquet tables -- plus keyword parameters, and returns a DataFrame."""
