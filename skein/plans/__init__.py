"""Named jobs.  Each takes a session and the folder holding the input tables
(``<name>.parquet``) and returns the job's result as a lazy DataFrame."""
