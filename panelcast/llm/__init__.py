"""Preparation of training text: personal data, secrets, quality, repeated text, benchmark
leaks, source mixing, fingerprints and token files, all as Spark jobs over whole corpora."""
