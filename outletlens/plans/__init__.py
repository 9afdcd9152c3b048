"""Jobs: read the tables of one folder, compose operators, and (where the job says so) write results."""
