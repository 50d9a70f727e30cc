"""The intake jobs. Each takes a session and the folder holding the landing
tables (plus optional parameters) and returns the job's result rows."""
