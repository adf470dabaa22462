"""Jobs that read and write workspace data, and the pipelines that orchestrate them."""
