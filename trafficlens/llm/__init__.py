"""Operators that prepare text corpora for training language models:
language identification, near-duplicate removal, benchmark decontamination,
quality and toxicity scoring, secret scanning, fingerprints, sharding,
sequence packing and web archives."""
