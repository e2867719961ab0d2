"""Session analysis pipelines: build a cohort from each task's parameters and produce five result tables."""
