"""DataFrame transformations: the job pipeline's stages and their shared building blocks."""
