"""Extract diagnosis codes from consultation notes with a language model, and evaluate the results."""
