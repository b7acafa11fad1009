"""End-to-end jobs.  Each job takes the session and the folder holding the
input tables and returns its result as a DataFrame; jobs with outputs write
them under the session's shared work folder or a caller-given path."""
