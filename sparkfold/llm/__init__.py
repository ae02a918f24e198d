"""Operators for preparing language-model training text: near-duplicate detection,
language and toxicity classification, decontamination, secret scans, tokenisation and
language-model scoring, each over whole tables of documents or vectors."""
