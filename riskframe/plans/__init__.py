"""End-to-end batch jobs: each combines operators and writes its results to given locations."""
