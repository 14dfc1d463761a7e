"""Preparing text for language-model training: near-duplicate joins, language
identification, web archives, line deduplication, token files, benchmark
decontamination, licence scans, URL rules, byte-pair encoding and quality rules."""
