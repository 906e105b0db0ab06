"""Load jobs: source to stage, stage to warehouse, and the end-to-end pipeline."""
