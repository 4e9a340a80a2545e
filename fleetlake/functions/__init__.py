"""Column-level building blocks shared by the jobs: naming grammar, hashing, times, paths."""
