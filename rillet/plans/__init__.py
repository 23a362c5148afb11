"""The jobs: produce, land and load stages, their reports, and the end-to-end pipeline."""
