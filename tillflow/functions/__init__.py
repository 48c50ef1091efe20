"""Column expressions shared by the jobs: JSON codec, time buckets, draws, money."""
