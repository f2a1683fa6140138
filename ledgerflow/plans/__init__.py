"""Plans: the pipeline's stages and reports as functions of DataFrames."""
