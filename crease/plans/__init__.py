"""Model pipelines, training, serving and evaluation jobs, and the job catalogue."""
