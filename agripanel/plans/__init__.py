"""End-to-end jobs that compose the operators, one function per job."""
