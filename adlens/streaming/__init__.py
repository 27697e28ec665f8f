"""Streaming jobs: reports and profiles kept up to date while raw log lines
arrive, surviving restarts."""
