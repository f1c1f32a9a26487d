"""Operators for preparing text corpora: quality rules, archives, decontamination, near
duplicates, language identification, tokenising, licence scans and chat formatting."""
