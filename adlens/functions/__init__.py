"""Column expressions shared by the jobs: text tests, funnel measures, labels,
coordinates and geohash cells, device ids and tags."""
