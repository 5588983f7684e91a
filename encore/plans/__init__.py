"""Job plans: each public job reads the tables below a folder and returns its result."""
