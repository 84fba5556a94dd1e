"""DataFrame-to-DataFrame operators: cleaning, profiling, sampling, synthesis, quality and models."""
