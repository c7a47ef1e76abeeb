"""End-to-end jobs.  Each ``run_*`` function takes a session and the folder holding the input
tables, runs one job over whole tables and returns its result as a DataFrame; the other
functions are the same jobs over DataFrames and explicit output folders."""
