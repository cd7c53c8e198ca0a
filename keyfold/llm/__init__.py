"""Operators for building language-model training data: mixing, archives, quality
rules, decontamination, URL filters, importance resampling, token output,
toxicity, n-gram scoring, near-duplicate detection, vector clusters and infilling
examples."""
