"""End-to-end jobs: corpus builds, restarts from stored stages, and per-question jobs."""
