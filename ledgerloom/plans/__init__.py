"""Ready-made jobs: each takes a SparkSession and the folder holding the input tables and
returns the job's result as a DataFrame (writing its tables on the way where it has any)."""
